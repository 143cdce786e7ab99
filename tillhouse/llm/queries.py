"""Queries that run each operator over its full input table in a corpus directory, using production settings."""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tillhouse.llm import warc
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.line_dedup import deduplicate_lines
from tillhouse.llm.mixing import Mix, mix_sources
from tillhouse.llm.packing import tokenize_and_chunk, pack_sequences
from tillhouse.llm.quality import QualityModel
from tillhouse.llm.tasks import workspace
from tillhouse.llm.token_store import write_token_store
from tillhouse.llm.tokenizing import DocumentEncoder
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.llm.vector_search import OneBitIndex
from tillhouse.sources.folders import work_folder

SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.7
TOXICITY_THRESHOLD = 0.5


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicate the payloads, and read back each page's record metadata."""
    archive_dir = (work_folder(spark) / "archives").path
    with workspace(spark) as scratch:
        crawl_dir = (scratch / "crawl").path
        warc.write_pages(
            read_table(spark, corpus_dir, "pages"), crawl_dir, compression_level=1
        )
        warc.deduplicate_archives(spark, crawl_dir, archive_dir)
    records = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 other embeddings by inner product."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def documents_without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all documents, dropping lines whose Jaccard similarity with an earlier line is at least 0.8."""
    return deduplicate_lines(read_table(spark, corpus_dir, "documents"))


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin().classes(read_table(spark, corpus_dir, "documents"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with one of four label folds held out."""
    docs = read_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = QualityModel.fit(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    return _build_score_report(
        docs, is_held_out, model.scorer(spark)("text"), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of five label folds held out."""
    score = fit_toxicity_model(spark, corpus_dir).scorer(spark)("text")
    return _build_score_report(
        read_table(spark, corpus_dir, "documents"),
        in_fold(5, 0),
        score,
        TOXICITY_THRESHOLD,
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words that the production mixture samples from each document."""
    allocations = build_production_mix(
        read_table(spark, corpus_dir, "documents")
    ).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return build_packing_report(read_table(spark, corpus_dir, "documents"))


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a token store, then look each up by id and return its start, length and checksum."""
    encoder = DocumentEncoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    store = write_token_store(
        read_table(spark, corpus_dir, "documents"),
        encoder,
        (work_folder(spark) / "tokens").path,
    )
    return store.lookup(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


QUERIES = (
    archived_pages,
    nearest_embeddings,
    documents_without_repeated_lines,
    exact_copies,
    near_duplicate_classes,
    quality_scores,
    toxicity_scores,
    source_mix,
    packed_pieces,
    stored_token_ids,
)


def fit_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    labels = read_table(spark, corpus_dir, "labels").filter(~in_fold(5, 0))
    return ToxicityModel.fit(read_table(spark, corpus_dir, "documents"), labels)


def build_production_mix(docs: DataFrame) -> Mix:
    """Build a mixture 1.5x the corpus size, with source weights cycling through 3, 1, 2 and a cap of two epochs."""
    return mix_sources(
        docs, lit([3, 1, 2])[col("source_no") % 3], budget=1.5, max_epochs=2
    )


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with a checksum."""
    encoder = DocumentEncoder(
        docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    chunks = tokenize_and_chunk(docs, encoder, SEQUENCE_TOKENS)
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's equivalent DuckDB SQL over the corpus tables, or None if it cannot be expressed in SQL."""
    sql_file = files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _build_score_report(
    docs: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
