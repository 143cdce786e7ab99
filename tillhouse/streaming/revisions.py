"""Incremental aggregates in which the latest record of an order replaces the previous one.

Spark's streaming aggregations do not support retractions. Here the state store keeps each order's latest record, and a
journal records each order's contribution to the totals. When an order changes, its previous entries are retracted and
its new ones added, and only the affected groups are written.

The journal is partitioned by arrival date, and each order's state lists its arrival dates, so a micro-batch reads only
the partitions of its re-sent orders. A group that cannot be updated by subtraction is recomputed from the partitions
that contain its entries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.domain import RECENCY_COLUMNS
from tillhouse.functions.times import to_utc_date
from tillhouse.functions.values import holds
from tillhouse.operators.joins import lookup_join, null_safe_join
from tillhouse.operators.orders import filter_not_null
from tillhouse.sources.folders import Folder, scratch_folder
from tillhouse.sources.plain_tables import (
    REMOVED,
    AppendLog,
    KeyedTable,
    distinct_partition_values,
)
from tillhouse.sources.streams import Pace
from tillhouse.streaming.runtime import consume_batch, for_each_batch

# Recompute a sum once the retracted amount exceeds this multiple of its magnitude. Until then, nine significant digits
# remain accurate.
_MAX_CHURN = 1e6


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class OrderTotalsSpec:
    """Specification of an incremental aggregation over orders.

    ``entries`` maps orders with the given ``fields`` to any number of rows each; it must preserve ``order_id`` and
    ``kafka_ts``. Lookups belong there, since its output is journaled unchanged. ``spread`` may then fan each entry out
    to several groups. Each group of ``keys`` gets ``order_count`` (its number of entries) and the ``sums`` and
    ``maxima``, which map output columns to entry columns. ``part`` is the table's partition expression.
    """

    fields: Sequence[str]
    entries: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    sums: Mapping[str, str] = field(default_factory=dict)
    maxima: Mapping[str, str] = field(default_factory=dict)
    spread: Callable[[DataFrame], DataFrame] = _identity
    part: Column | None = None


class IncrementalTotals:
    """Maintains the aggregate table defined by an ``OrderTotalsSpec`` from a stream of flattened records."""

    def __init__(self, folder: Folder, totals: OrderTotalsSpec):
        self.totals = totals
        self.table = KeyedTable(folder, totals.keys, totals.part)
        self.journal = AppendLog(self.table.home / "journal", to_utc_date("kafka_ts"))

    def start(self, records: DataFrame, trigger: Pace) -> StreamingQuery:
        record = struct("kafka_ts", *self.totals.fields)
        latest_orders = (
            filter_not_null(records, "order_id")
            .groupBy("order_id")
            .agg(
                max_by(record, struct(*RECENCY_COLUMNS)).alias("record"),
                when(count("*") > 1, collect_set(to_utc_date("kafka_ts"))).alias(
                    "repeated_on"
                ),
            )
            .select("order_id", "record.*", "repeated_on")
        )
        return for_each_batch(
            latest_orders, self._write_batch, self.table.home, trigger, "update"
        )

    def read(self) -> DataFrame:
        sums = (
            when(col(f"{name}_values") > 0, col(name)).alias(name)
            for name in self.totals.sums
        )
        return self.table.read().select(
            *self.totals.keys, "order_count", *sums, *self.totals.maxima
        )

    def _write_batch(self, changed_orders: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.table.folder.spark) as scratch:
            if batch_id <= self.journal.version():
                consume_batch(changed_orders)
                changelog = self.journal.read_write(batch_id)
            else:
                changelog = scratch.stage(self._bookings(changed_orders, scratch))
                self.journal.append(changelog, batch_id)
            if batch_id > self.table.version():
                self.table.upsert(self._new_totals(changelog, scratch), batch_id)

    def _booked_in(self, orders: DataFrame) -> DataFrame:
        return self.totals.entries(orders).withColumn("weight", lit(1).cast("long"))

    def _bookings(self, changed_orders: DataFrame, scratch: Folder) -> DataFrame:
        """Return the orders' new entries with ``weight`` 1 and their previous ones with -1. Equal entries cancel out."""
        if not self.journal.exists():
            return self._booked_in(changed_orders)
        changed_orders = scratch.stage(changed_orders)
        entries = self._booked_in(changed_orders)
        resent_orders = filter_not_null(changed_orders, "repeated_on")
        if not (
            days := distinct_partition_values(resent_orders, explode("repeated_on"))
        ):
            return entries
        previous_entries = lookup_join(
            self.journal.read(days),
            resent_orders.select("order_id"),
            "order_id",
            "left_semi",
        )
        return (
            entries.unionByName(previous_entries.withColumn("weight", -col("weight")))
            .groupBy(*entries.drop("kafka_ts", "weight").columns)
            .agg(F.max("kafka_ts").alias("kafka_ts"), F.sum("weight").alias("weight"))
            .filter(col("weight") != 0)
        )

    def _new_totals(self, changelog: DataFrame, scratch: Folder) -> DataFrame:
        """Return the updated totals for the groups affected by the changelog."""
        deltas = self._sum_up(
            self.totals.spread(changelog),
            collect_set(to_utc_date("kafka_ts")).alias("journal_days"),
        )
        if not self.table.exists():
            return deltas
        keys = list(self.totals.keys)
        deltas = scratch.stage(deltas)
        candidates = self.table.read_around(deltas)
        stored_totals = lookup_join(
            candidates, deltas.select(*keys), keys, "left_semi", nulls_match=True
        )
        groups = scratch.stage(self._merge(deltas.unionByName(stored_totals)))
        groups_to_recompute = groups.filter(self._is_doubtful())
        if days := distinct_partition_values(
            groups_to_recompute, explode("journal_days")
        ):
            recomputed = self._recompute(groups_to_recompute, self.journal.read(days))
            groups = groups.filter(~self._is_doubtful()).unionByName(recomputed)
        return groups.withColumn(REMOVED, col("order_count") == 0)

    def _sum_up(self, entries: DataFrame, *extra_measures: Column) -> DataFrame:
        """Aggregate weighted entries, tracking the non-null count per sum and the retracted value per measure."""
        weight = col("weight")
        measures = [F.sum(weight).alias("order_count"), *extra_measures]
        for name, column in self.totals.sums.items():
            value = col(column)
            measures += [
                F.sum(value * weight).alias(name),
                F.sum(when(value.isNotNull(), weight)).alias(f"{name}_values"),
                F.sum(when(weight < 0, F.abs(value.cast("double")))).alias(
                    f"{name}_left"
                ),
            ]
        for name, column in self.totals.maxima.items():
            measures += [
                F.max(when(weight > 0, col(column))).alias(name),
                F.max(when(weight < 0, col(column))).alias(f"{name}_left"),
            ]
        # A retracted maximum can be ignored if an equal or greater value was added.
        retracted_maxima = {
            f"{name}_left": when(
                ~holds(col(name) >= col(f"{name}_left")), col(f"{name}_left")
            )
            for name in self.totals.maxima
        }
        return (
            entries.groupBy(*self.totals.keys)
            .agg(*measures)
            .withColumns(retracted_maxima)
        )

    def _merge(self, partial_totals: DataFrame) -> DataFrame:
        max_columns = {
            f"{name}{suffix}" for name in self.totals.maxima for suffix in ("", "_left")
        }
        measures = partial_totals.drop(*self.totals.keys, "journal_days").columns
        return partial_totals.groupBy(*self.totals.keys).agg(
            *(
                (F.max if name in max_columns else F.sum)(name).alias(name)
                for name in measures
            ),
            array_distinct(flatten(collect_list("journal_days"))).alias("journal_days"),
        )

    def _is_doubtful(self) -> Column:
        """Flag groups to recompute: a maximum was retracted, or a sum lost precision or had NaN or infinity retracted."""
        needs_recompute = lit(False)
        for name in self.totals.sums:
            retracted = col(f"{name}_left")
            needs_recompute |= (retracted >= float("inf")) | (
                retracted > _MAX_CHURN * greatest(F.abs(name), lit(1))
            )
        for name in self.totals.maxima:
            needs_recompute |= col(f"{name}_left") >= col(name)
        return holds(needs_recompute) & (col("order_count") > 0)

    def _recompute(self, groups: DataFrame, journal: DataFrame) -> DataFrame:
        """Recompute groups from their unretracted journal entries, preserving ``journal_days``."""
        keys = self.totals.keys
        entries = lookup_join(
            self.totals.spread(journal),
            groups.select(*keys),
            keys,
            "left_semi",
            nulls_match=True,
        )
        net_entries = entries.groupBy(*entries.drop("kafka_ts", "weight").columns).agg(
            F.sum("weight").alias("weight")
        )
        totals = self._sum_up(net_entries.filter(col("weight") != 0))
        return null_safe_join(totals, groups.select(*keys, "journal_days"), keys)
