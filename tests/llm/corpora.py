"""Small test corpora. All texts, insults and noise are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.sources.folders import work_folder

SYLLABLES = "ba ke mi no ru sta le or än é ti ch un wa".split()
INSULTS = ("nitwit", "dolt", "buffoon", "imbecile")

# Column names the operators use internally, plus one that requires quoting in SQL.
CONFLICTING_COLUMN_NAMES = (
    "count row key label line words lines size draw epoch block slot start length offset piece ids score kept keep_id "
    "class_id n_links text_id root digest bucket hood copies taken target times n_lines removed_lines group payload "
    "archive position shard code _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t a\x0b\x0cb \r\n",
    "a b",
    "\x00",
    "no break   \U0001f600",
    "x" * 70_000,
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Write rows to a three-file Parquet table and read it back as a DataFrame."""
    table_dir = Path(work_folder(spark).path)
    write_table(table_dir, rows, schema)
    return spark.read.parquet(str(table_dir))


def write_table(table_dir: Path, rows: list[tuple], schema: str) -> None:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table_dir.mkdir(parents=True)
    for part in range(3):
        records = [dict(zip(arrow_schema.names, row)) for row in rows[part::3]]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            table_dir / f"part-{part}.parquet",
        )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_text(rng: random.Random, word_count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(len(words) < 2, 1)
        ).split()
    return " ".join(words)


def insert_insults(rng: random.Random, text: str, insults: list[str]) -> str:
    words = text.split(" ")
    for insult in insults:
        words.insert(rng.randint(0, len(words)), insult)
    return " ".join(words)


def tokenize_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
