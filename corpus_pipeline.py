"""Build packed training sequences from raw documents: toxicity filtering, line and document dedup, mixing and packing.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve the
input columns, whatever their names. Null texts are treated as empty. The three middle stages are keyed on doc_id:
they drop rows with a null id and keep one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    inline,
    length,
    size,
    struct,
    when,
)

from tillhouse.llm.corpus import deduplicate_by_id, read_table
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.line_dedup import deduplicate_lines
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_report,
    build_production_mix,
    fit_toxicity_model,
)
from tillhouse.llm.tasks import write_and_reload, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return docs.filter(
        fit_toxicity_model(spark, sf_dir).scorer(spark)("text") < TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and drop documents that become blank as a result."""
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", expr("struct(* EXCEPT (text))").alias("others"))
    )
    is_changed = size("removed_lines") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("others.n_chars"))
    filtered_df = deduped_df.filter(~is_changed | col("text").rlike(r"\S"))
    row = col("others").withField("n_chars", n_chars).withField("text", col("text"))
    return filtered_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    representative_ids_df = JaccardJoin().classes(docs).filter("kept").select("doc_id")
    return deduplicate_by_id(docs).join(
        representative_ids_df.hint("shuffle_hash"), "doc_id", "left_semi"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, rounding the repeat count of a source's partially sampled document."""
    repeat_count = F.round(col("taken") / col("size")).cast("int").alias("times")
    sampled_df = (
        build_production_mix(docs)
        .taken()
        .filter("taken > 0")
        .select("doc_id", repeat_count)
    )
    rows_df = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return rows_df.join(sampled_df.hint("shuffle_hash"), "doc_id").select(
        inline(array_repeat("row", "times"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including repeated rows, a position in a training sequence."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return write_and_reload(last_stage(spark, docs, sf_dir))
