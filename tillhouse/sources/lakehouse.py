"""The bronze, silver, gold and quarantine tables of the order pipeline."""

from __future__ import annotations

from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import AppendTable, TimeIndexedTable


class Lakehouse:
    """Defines table names and partitioning under a root directory, so that writers and readers stay consistent.

    If ``namespace`` is set, each ETL stage publishes its table to that namespace.
    """

    def __init__(self, folder: Folder, namespace: str | None = None):
        self.folder = folder
        self.namespace = namespace
        self.bronze = TimeIndexedTable(
            folder / "bronze", "kafka_ts", partition_by=["arrival_day"]
        )
        self.quarantine = TimeIndexedTable(folder / "quarantined_frames", "kafka_ts")
        self.silver = AppendTable(folder / "silver", partition_by=["order_day"])
        self.gold = AppendTable(folder / "gold", partition_by=["order_day"])
