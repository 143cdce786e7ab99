"""Tests for the queries and pipeline on full corpus directories. The injected insults are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    insert_insults,
    generate_text,
    table,
    with_conflicting_columns,
    write_table,
)
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
QUERIES = [*queries.QUERIES, corpus_pipeline.run]


def write_corpus(corpus_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        write_table(corpus_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(corpus_dir)


def documents(texts: dict[int, str | None]) -> list[tuple]:
    return [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return 200 texts, every fourth one toxic, plus three duplicate cases.

    Document 200 has duplicate lines, 201 is an exact duplicate, and 202 is a near-duplicate with different line breaks.
    """
    rng = random.Random(18)
    clean_texts = [
        f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}" for _ in range(200)
    ]
    texts = {
        n: insert_insults(rng, text, rng.sample(INSULTS, n % 4 == 0))
        for n, text in enumerate(clean_texts)
    }
    return texts | {
        200: f"own line\n{texts[1]}",
        201: texts[2],
        202: apply_random_edits(rng, texts[3].replace("\n", " "), 1),
    }


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, texts) -> str:
    labels = [(n, 1, int(n % 4 == 0)) for n in range(200)]
    pages = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(texts),
        labels=labels,
        pages=pages,
    )


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if queries.get_reference_sql(query)]
)
def test_queries_match_reference_sql(spark, data_dir, corpus, query):
    for corpus_dir in (corpus, str(data_dir / "sf0.01")):
        assert_same_rows(
            query(spark, corpus_dir),
            collect_rows(run_sql(queries.get_reference_sql(query), corpus_dir)),
        )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_empty_results(
    query, side_by_side, session_with, tmp_path_factory
):
    def check(query):
        spark = session_with({"spark.sql.shuffle.partitions": "1"})
        assert (
            query(
                spark, write_corpus(tmp_path_factory.mktemp(query.__name__))
            ).collect()
            == []
        )

    side_by_side(check)


def test_cli_writes_output(spark, corpus, texts, tmp_path):
    main(["exact_copies", corpus, "--output", str(tmp_path / "copies")])
    assert (
        spark.read.parquet(str(tmp_path / "copies")).filter("kept").count()
        == len(texts) - 1
    )


def test_packed_sequences_reflect_every_pipeline_stage(spark, corpus):
    chunks = corpus_pipeline.run(spark, corpus).collect()

    chunks_per_doc = Counter(chunk.doc_id for chunk in chunks)
    assert set(chunks_per_doc) == {n for n in range(200) if n % 4} | {200}
    assert set(chunks_per_doc.values()) == {
        1,
        2,
    } and chunks_per_doc.total() == pytest.approx(1.5 * len(chunks_per_doc), abs=2)
    assert {chunk.length for chunk in chunks if chunk.doc_id == 200} == {3}


# Document IDs each stage returns for the edge-case rows below. Mixing samples every text containing words once or twice.
EXPECTED_IDS_BY_STAGE = {
    "toxicity": {None, *range(10)},
    "line_dedup": {0, 1, 2, 3, 4, 6, 7, 8},
    "jaccard_join": {0, 4, 6, 7, 8},
    "mixing": {4, 5, 6, 7, 8, 9},
    "packing": {None, *range(10)},
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    name, stage, side_by_side, session_with, corpus
):
    def check(name, stage):
        spark = session_with({})
        rows = documents(dict(enumerate([*EDGE_CASE_TEXTS, "a b"])))
        docs_df = with_conflicting_columns(
            table(spark, [*rows, *rows, (None,) * 5], SCHEMAS["documents"])
        )

        result_df = stage(spark, docs_df, corpus)

        actual = result_df.collect()
        assert {row.doc_id for row in actual} == EXPECTED_IDS_BY_STAGE[name]
        assert name == "packing" or (
            result_df.dtypes == docs_df.dtypes and set(actual) <= set(docs_df.collect())
        )

    side_by_side(check)
