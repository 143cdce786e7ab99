"""Test the quality and toxicity classifiers on held-out documents. Obfuscated insults and noise are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    insert_insults,
    generate_text,
    table,
    with_conflicting_columns,
    write_table,
)
from tillhouse.llm.deobfuscation import ALPHABET_SIZE, count_trigrams, build_lattice
from tillhouse.llm.model_files import load_model, save_model
from tillhouse.llm.network import Network, fit_temperature, sigmoid
from tillhouse.llm.quality import QualityModel, WordVectors
from tillhouse.llm.queries import quality_scores, toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel, _distributed_gradient_fn

QUERIES = [
    (quality_scores, "quality", 4, 2, 0.7),
    (toxicity_scores, "toxic", 5, 0, 0.5),
]
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

OBFUSCATION_CASES = {
    "N1TW1T": "nitwit",
    "d0l7": "dolt",
    "do1t!": "dolt!",
    "!mb3c!l3": "imbecile",
    "n*twit": "nitwit",
    "dooooolt": "dolt",
    "niitwit": "nitwit",
    "do\u200blt": "dolt",
    "buffffooooon": "buffoon",
    "d o l t": "dolt",
    "b.u.f.f.o.o.n": "buffoon",
    "imbe-cile": "imbecile",
    "n 1 t w 1 t": "nitwit",
    "buff000000n": "buffoon",
}


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityModel:
    rng = random.Random(12)
    docs = [
        (
            n,
            insert_insults(
                rng, generate_text(rng, 80), rng.sample(INSULTS, n % 4 == 0)
            ),
        )
        for n in range(600)
    ]
    # The character model treats double letters unseen in its training corpus as obfuscation.
    docs += [(600 + n, "call me") for n in range(20)]
    return ToxicityModel.fit(
        table(spark, docs),
        table(spark, [(n, 1, int(n % 4 == 0)) for n in range(600)], LABELS_SCHEMA),
    )


@pytest.mark.parametrize(("query", "label", "folds", "fold", "cut_off"), QUERIES)
def test_held_out_accuracy(spark, data_dir, query, label, folds, fold, cut_off):
    labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    }

    rows = query(spark, str(data_dir / "sf0.1")).collect()

    assert (
        len(rows) == pq.read_metadata(data_dir / "sf0.1" / "documents.parquet").num_rows
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut_off)
    for value in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == value
        ]
        assert predictions.count(value) > 0.9 * len(predictions)


@pytest.mark.parametrize(("query", "label", "folds", "fold", "cut_off"), QUERIES)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, label, folds, fold, cut_off
):
    sample_dir = data_dir / "sf0.001"
    labels = [
        (row["doc_id"], row[label])
        for row in pq.read_table(sample_dir / "labels.parquet").to_pylist()
    ]
    flipped_labels = [
        (doc_id, value ^ (zlib.crc32(str(doc_id).encode()) % folds == fold))
        for doc_id, value in labels
    ]
    write_table(
        tmp_path / "labels.parquet", flipped_labels, f"doc_id long, {label} int"
    )
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, str(sample_dir)).collect()
    )


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize(
    "marks", [[], [(0, None, None), (1, 1, 0), (1, 1, 0), (8, 1, 0), (None, 0, 1)]]
)
def test_scores_edge_case_rows_even_without_labels(spark, model, marks):
    docs_df = with_conflicting_columns(
        table(spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "")])
    )

    scorer = model.fit(
        docs_df, with_conflicting_columns(table(spark, marks, LABELS_SCHEMA))
    ).scorer(spark)

    rows = docs_df.select("text", scorer("text")).collect()
    assert (
        len(rows) == len(EDGE_CASE_TEXTS) + 2
        and np.ptp([score for text, score in rows if not text]) < 1e-12
    )
    assert all(
        0 <= score <= 1 and (model is QualityModel or score < 0.5) for _, score in rows
    )


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, kind):
    rng = random.Random(16)
    path = tmp_path / "model.npz"
    docs_df = table(
        spark,
        [
            (n, insert_insults(rng, generate_text(rng, 30), rng.sample(INSULTS, n % 2)))
            for n in range(300)
        ],
    )
    model = kind.fit(
        docs_df, table(spark, [(n, n % 2, n % 2) for n in range(300)], LABELS_SCHEMA)
    )
    save_model(model, path)

    scores = docs_df.select(
        *(
            classifier.scorer(spark)("text")
            for classifier in (model, load_model(kind, path))
        )
    ).collect()

    assert all(before == after for before, after in scores) and len(set(scores)) > 1
    with pytest.raises(FileExistsError):
        save_model(model, path)
    with pytest.raises(ValueError, match="holds no Network"):
        load_model(Network, path)


@pytest.mark.parametrize("own_words", [0, 1])
def test_learns_all_insults_despite_heavily_duplicated_long_toxic_docs(
    spark, own_words
):
    rng = random.Random(18)

    # Synthetic random-letter words add about 30,000 benign words and stems to the long documents.
    def generate_noise(word_count: int) -> str:
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(word_count)
        )

    toxic_texts = [
        f"{text} {generate_noise(own_words)}"
        for text in [f"dolt {generate_noise(2000)}" for _ in range(3)]
        for _ in range(25)
    ]
    toxic_texts += [
        insert_insults(rng, generate_text(rng, 40), [insult])
        for insult in INSULTS
        for _ in range(12)
    ]
    docs = list(enumerate(toxic_texts + [generate_text(rng, 40) for _ in range(600)]))
    labels = [(n, 1, int(n < len(toxic_texts))) for n, _ in docs]

    model = ToxicityModel.fit(table(spark, docs), table(spark, labels, LABELS_SCHEMA))

    assert (
        model.scores(
            pa.array(
                [
                    insert_insults(rng, generate_text(rng, 40), [insult])
                    for insult in INSULTS
                ]
            )
        ).min()
        > 0.5
    )
    assert (
        model.scores(pa.array([generate_text(rng, 40) for _ in range(50)])).max() < 0.5
    )


def test_duplicated_toxic_text_does_not_penalize_its_benign_words(spark):
    rng = random.Random(19)
    benign_text = "please water the garden"
    docs = [
        (n, insert_insults(rng, generate_text(rng, 30), ["dolt"] * (n < 30)))
        for n in range(300)
    ]
    docs += [(-n, f"{benign_text} nitwit") for n in range(1, 40)]

    model = ToxicityModel.fit(
        table(spark, docs),
        table(spark, [(n, 1, int(n < 30)) for n, _ in docs], LABELS_SCHEMA),
    )

    empty_score, benign_score, insult_score = model.scores(
        pa.array(["", benign_text, "dolt"])
    )
    assert empty_score == benign_score < 0.5 < insult_score


def test_distributed_gradients_match_in_memory_gradients(spark, monkeypatch):
    rng = random.Random(20)
    rows = [
        (
            n,
            n % 2,
            rng.sample(range(9), n % 5),
            [1 + rng.random() for _ in range(n % 5)],
        )
        for n in range(60)
    ]
    hits_df = table(
        spark, rows, "doc_id long, label int, terms array<int>, presence array<double>"
    )
    params = np.linspace(0, 1, 10), np.array([-1.0])
    in_memory_gradients = _distributed_gradient_fn(hits_df)(*params)

    monkeypatch.setattr("tillhouse.llm.toxicity._HITS_IN_MEMORY", 0)

    assert _distributed_gradient_fn(hits_df)(*params) == pytest.approx(
        in_memory_gradients, rel=1e-12
    )


def test_words_with_same_context_have_similar_vectors(spark):
    rng = random.Random(13)
    templates = {"cat": "fed {} purrs", "dog": "fed {} purrs", "tax": "pay {} rises"}
    docs = [
        (n, templates[word].format(word))
        for n, word in enumerate(rng.choices(list(templates), k=60))
    ]

    cat, dog, tax = WordVectors.learn(table(spark, docs)).pooled(pa.array(templates))[
        :, :64
    ]

    assert cat @ dog > 0.99 and abs(cat @ tax) < 0.5


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(14).standard_normal((6000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    model = Network.fit(features[:5000], labels[:5000])
    assert np.mean((model.probabilities(features[5000:]) > 0.5) == labels[5000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(15)
    logits = 2 * rng.standard_normal(20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.08)


def test_restores_and_scores_obfuscated_insults(spark, toxicity):
    rng = random.Random(16)
    texts = [
        f"{generate_text(rng, 30)} {obfuscated} {generate_text(rng, 3000)}"
        for obfuscated in OBFUSCATION_CASES
    ]
    restored_df = table(spark, list(enumerate(OBFUSCATION_CASES))).select(
        "text", toxicity.restorer(spark)("text")
    )

    assert dict(restored_df.collect()) == OBFUSCATION_CASES
    assert toxicity.scores(pa.array(texts)).min() > 0.5


@pytest.mark.parametrize(
    ("disguise", "meant"),
    # These obfuscations are synthetic test data.
    [
        ("d  o  l  t", "dolt"),
        ("d. o. l. t", "dolt"),
        ("d--o--l--t", "dolt"),
        ("n - 1 - t - w - i - t", "nitwit"),
        ("imbe--cile", "imbecile"),
        ("nit wit", "nitwit"),
        ("im be cile!", "imbecile!"),
        ("buf f00000n", "buffoon"),
        ("imbec1l e", "imbecile"),
    ],
)
def test_restores_insults_split_by_spaces_and_repeated_separators(
    toxicity, disguise, meant
):
    texts = pa.array([f"bake {disguise} mino"])

    assert toxicity.deobfuscator.restore(texts) == [f"bake {meant} mino"]
    assert toxicity.scores(texts)[0] > 0.5


def test_does_not_merge_words_on_partial_insult_match(toxicity):
    texts = [
        "unit witba",
        "nit witba",
        "imbe ba",
        "nit\nwit",
        "nit",
        "wit",
        "ba dolt ke",
        "dolt nitwit",
        "dolt t",
    ]
    assert toxicity.deobfuscator.restore(pa.array(texts)) == texts


def test_loads_legacy_model_without_likely_trie(toxicity, tmp_path):
    save_model(toxicity, tmp_path / "whole.npz")
    with np.load(tmp_path / "whole.npz") as entries:
        np.savez(
            tmp_path / "older.npz",
            **{name: entries[name] for name in entries if "likely_trie" not in name},
        )

    assert (
        load_model(ToxicityModel, tmp_path / "older.npz").scores(
            pa.array(["d. o. l. t"])
        )[0]
        > 0.5
    )


def test_deobfuscation_preserves_benign_text(toxicity):
    texts = [
        generate_text(random.Random(17), 20_000),
        "call 555-0100 at 10.30, pay $20! 1 2 3 | a b",
        "",
        "bake\nmino",
    ]
    restored = toxicity.deobfuscator.restore(pa.array(texts))

    assert restored[1:] == texts[1:]
    assert all(
        old == new or "ééé" in old
        for old, new in zip(texts[0].split(" "), restored[0].split(" "), strict=True)
    )
    assert toxicity.scores(pa.array(texts)).max() < 0.5


@settings(deadline=None, max_examples=40)
@given(st.text("dolt10!. ", min_size=1, max_size=5))
def test_viterbi_matches_brute_force(toxicity, observed):
    def log_probability(candidate: str) -> float:
        counts = np.zeros(ALPHABET_SIZE**3, np.int64)
        count_trigrams(pa.array([candidate]), counts)
        return (
            counts[counts > 0]
            @ toxicity.deobfuscator.log_probabilities.ravel()[counts > 0]
        )

    paths = [
        ("".join(texts), sum(costs))
        for texts, costs in (zip(*path) for path in product(*build_lattice(observed)))
    ]
    scored_candidates = [
        (channel_score + log_probability(candidate), candidate)
        for candidate, channel_score in paths
    ]
    best_candidates = [
        candidate
        for score, candidate in scored_candidates
        if score > max(scored_candidates)[0] - 1e-9
    ]
    assert toxicity.deobfuscator.decode(observed) in best_candidates
