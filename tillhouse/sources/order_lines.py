"""Order lines for reporting, read from the gold table or directly from bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.enrichment import with_locations, with_usd
from tillhouse.operators.joins import one_to_one_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.tables import AppendTable


class OrderLines:
    """Reads order lines as rows that each represent ``line_count`` lines.

    Rows from the gold table at ``gold_dir`` keep the exchange rate applied at processing time and survive batch purges.
    Without ``gold_dir``, each bronze record represents all of its lines and is converted at the current rates.
    """

    def __init__(
        self, spark: SparkSession, source: Source, gold_dir: str | None = None
    ):
        self._shop = Shop(spark, source)
        self._gold = AppendTable(Folder(spark, str(gold_dir))) if gold_dir else None

    def counted(self) -> DataFrame:
        return (
            self._gold.read().withColumn("line_count", lit(1))
            if self._gold
            else self._shop.lines()
        )

    def priced(self) -> DataFrame:
        """Return the rows of ``counted`` with a ``total_amount_usd`` column."""
        return (
            self.counted()
            if self._gold
            else with_usd(self.counted(), self._shop.rates())
        )

    def missing_places(self) -> DataFrame | None:
        """Return the address-to-location lookup, or None if the lines already have location columns."""
        return None if self._gold else self._shop.places()

    def by_place(self, lines: DataFrame, agg_expr: Column) -> DataFrame:
        """Return partial aggregates with ``city`` and ``country``. Locations are joined after aggregation."""
        if self._gold:
            return lines.groupBy("city", "country").agg(agg_expr)
        return with_locations(
            lines.groupBy("shipping_address").agg(agg_expr),
            self._shop.places(),
            one_to_one_join,
        )
