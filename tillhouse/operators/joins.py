"""Skew-resistant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    input_file_name,
    lit,
    map_filter,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform_values,
    try_element_at,
    xxhash64,
)

from tillhouse.sources.folders import Folder

# Called with (rows, lookup, join key). ``lookup_join``, ``one_to_one_join`` and ``join_per_file`` return the same rows.
LeftJoin = Callable[[DataFrame, DataFrame, str], DataFrame]

# Keys are counted in this many hash buckets, which bounds the skew statistics regardless of key cardinality.
_BUCKETS = 16384

# A bucket gets enough salt values that none holds more than this fraction of all rows.
_MAX_SHARE = 1 / 4096

# Session config: inputs smaller than this many bytes are joined without skew detection.
MIN_SALTED_BYTES = "spark.tillhouse.minSaltedBytes"
_DEFAULT_MIN_SALTED_BYTES = 16 << 20

# The duplicate-key bitmap has one 64-bit word per two duplicate keys, capped at this many words (8 MB).
_MAX_BITMAP_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one or a few rows per key, keeping the join key columns from ``rows`` only.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``; ``condition`` is an additional join predicate.

    A lookup within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. Otherwise hot keys are salted across many
    tasks, and only their lookup rows are replicated. Adaptive query execution does not handle this skew when the lookup
    is itself aggregated on the join key. Salting is skipped for input small enough for a single task.

    Hot keys are detected by counting ``rows``, or ``skewed_like`` if given as a cheaper source of the same keys.
    When chaining joins, pass the chain's original input or stage the rows; otherwise each count nests all prior joins.

    If ``broadcast_limit`` (in bytes) is set, no larger lookup is broadcast and Spark cannot broadcast ``rows`` instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, broadcast_limit):
        return _join(rows, broadcast(lookup), keys, how, nulls_match, condition)
    if not rows.isStreaming and not _fits_one_task(rows):
        salt_count = _salt_count_per_key(
            rows if skewed_like is None else skewed_like, keys
        )
        # Unlike a random salt, the partition id is deterministic across task retries.
        rows = rows.withColumn("_salt", pmod(spark_partition_id(), salt_count))
        lookup = lookup.withColumn("_salt", salt_count)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), col("_salt") - 1)))
        keys.append("_salt")
    if broadcast_limit is not None:
        lookup = lookup.hint("merge")
    return _join(rows, lookup, keys, how, nulls_match, condition).drop("_salt")


def one_to_one_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join rows that have unique keys. Unique keys cannot be skewed, so skew detection is skipped."""
    return rows.join(lookup, key, "left")


def join_per_file(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a table's ``rows`` to a large lookup with one row per key, partitioning by input file.

    A regular join would repartition the rows by key, and restoring the file layout would need a second shuffle. Here
    each file gets its own partition, with only the lookup rows that the file needs. A hot key stays spread across one
    task for each file that contains it.
    """
    files = sorted(rows.inputFiles())
    if not files:
        return rows.join(lookup, key, "left")
    partition_ids = rows.sparkSession.createDataFrame(
        list(enumerate(files)), "_task int, _file string"
    )
    rows = rows.withColumn("_file", input_file_name()).join(
        broadcast(partition_ids), "_file", "left"
    )
    # Fall back to a hash if the file system formats a path differently in its listing.
    rows = rows.withColumn("_task", coalesce("_task", F.hash("_file"))).drop("_file")
    file_lookup = rows.select("_task", key).distinct().join(lookup, key)
    rows, file_lookup = (
        side.repartitionById(len(files), "_task") for side in (rows, file_lookup)
    )
    return _join(
        rows,
        file_lookup.hint("shuffle_hash"),
        ["_task", key],
        "left",
        nulls_match=False,
    ).drop("_task")


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality, keeping the join key columns from ``rows`` only."""
    return _join(rows, other, keys, how, nulls_match=True)


def with_membership_flag(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether a row's key is among the distinct keys in ``members``."""
    flagged = lookup_join(rows, members.withColumn(flag, lit(True)), members.columns)
    return flagged.withColumn(flag, col(flag).isNotNull())


def build_duplicate_key_filter(
    rows: DataFrame, key: str, staging_dir: Folder
) -> Column:
    """Build a predicate that matches every duplicate key in ``rows``, with some false positives.

    It probes a bitmap of the duplicate keys' hashes, so it can split rows without a shuffle. The false positive rate
    is about 3%, and rises once the bitmap reaches its maximum size.
    """
    key_hash = xxhash64(key)
    duplicate_hashes = staging_dir.stage(
        rows.groupBy(key_hash.alias("code")).count().filter("count > 1").select("code")
    )
    word_count = min(duplicate_hashes.count() // 2 + 1, _MAX_BITMAP_WORDS)

    def get_word_index_and_mask(hash_value: Column) -> tuple[Column, Column]:
        mask = call_function(
            "shiftleft", lit(1).cast("long"), hash_value.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(hash_value, 6), lit(word_count)).cast("int"), mask

    zero_words = rows.sparkSession.range(word_count).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    masks = zero_words.union(
        duplicate_hashes.select(*get_word_index_and_mask(col("code")))
    )
    words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = get_word_index_and_mask(key_hash)
    return bitmap[word_index].bitwiseAND(mask) != 0


def prune_lookup(
    lookup: DataFrame, rows: DataFrame, key: str, staging_dir: Folder
) -> DataFrame:
    """Filter a lookup that is too large to broadcast down to the distinct keys in ``rows``.

    For a daily load or a micro-batch, the result can often be broadcast, so neither side is shuffled.
    """
    if fits_broadcast(lookup):
        return lookup
    return staging_dir.stage(
        lookup.join(staging_dir.stage(rows.select(key).distinct()), key, "left_semi")
    )


def fits_broadcast(lookup: DataFrame, limit: int | None = None) -> bool:
    """Check whether the lookup's estimated size is within the session's broadcast threshold and ``limit``, if set."""
    estimated_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(estimated_bytes) <= (
        threshold if limit is None else min(threshold, limit)
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the size of the plan's largest source table, since Spark estimates a join as the product of its sides."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _fits_one_task(rows: DataFrame) -> bool:
    return input_bytes(rows) < int(
        rows.sparkSession.conf.get(MIN_SALTED_BYTES, str(_DEFAULT_MIN_SALTED_BYTES))
    )


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    condition: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    join_conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def _salt_count_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Compute the number of salt values for each key, using one counting pass over the key columns of ``rows``."""
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS))
    bucket_sizes = rows.groupBy(bucket.alias("bucket")).count()
    bucket_stats = bucket_sizes.agg(
        map_from_entries(collect_list(struct("bucket", "count"))).alias("sizes"),
        F.sum("count").alias("total"),
    )
    max_rows_per_salt = greatest(col("total") * _MAX_SHARE, lit(1))
    salt_counts = transform_values(
        "sizes", lambda _, size: ceil(size / max_rows_per_salt).cast("int")
    )
    hot_buckets = bucket_stats.select(
        map_filter(salt_counts, lambda _, count: count > 1)
    ).scalar()
    return coalesce(try_element_at(hot_buckets, bucket), lit(1))
