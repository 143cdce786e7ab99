"""Exactly-once incremental processing, without deleting or rereading input that has already been processed."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, collect_set, count, lit, when

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder, persisted
from tillhouse.sources.tables import AppendTable

FILE = "input_file"

# A ledger entry tracks the rows of one batch in one file. They are claimed by the entry's load (taken), deferred to a
# later load (waiting), or were already processed from a file that has since been rewritten (moved).
_ENTRY = [FILE, "batch_id"]
_TAKEN = "taken"
_WAITING = "waiting"
_MOVED = "moved"


class ChangedBatchError(RuntimeError):
    """Raised when a processed batch reappears with a different row count, so its new rows cannot be identified."""


@dataclass(frozen=True)
class BatchInput:
    """Input rows with ``batch_id`` and ``FILE`` columns, plus all file paths (empty if not read from a path)."""

    rows: DataFrame
    files: frozenset[str] = frozenset()

    def of_files(self, files: Collection[str]) -> DataFrame:
        """Return the rows from the given files without scanning the others."""
        return (
            self.rows
            if self.files <= set(files)
            else self.rows.filter(col(FILE).isin(list(files)))
        )


@dataclass(frozen=True)
class Load:
    """One incremental load. An interrupted load is replayed with the same number and rows."""

    rows: DataFrame
    number: int
    row_count: int


class BatchLedger:
    """Tracks the files and batches loaded into a table, in a subdirectory of that table.

    A load's rows are claimed, written by the job under the load number, and only then marked as finished. If a run
    fails at any point, the next run completes the pending claim. A table has one ledger per ``feed``.

    Only untracked files are scanned. Late-arriving rows of a finished batch are processed like any others, and a
    batch whose files were rewritten is recognised by its row count.
    """

    def __init__(self, table_folder: Folder, feed: str = "main"):
        self._entries = AppendTable(table_folder / "_ledger" / feed / "entries")
        self._finished = table_folder / "_ledger" / feed / "finished"

    def process(
        self,
        source: BatchInput,
        write: Callable[[Load], object],
        exclude: DataFrame | None = None,
        only: DataFrame | None = None,
    ) -> None:
        """Call ``write`` to replay any interrupted load, then again to load any new rows.

        A new load defers the batch IDs in ``exclude``, which must be distinct, and is limited to ``only`` if given.
        """
        load_no = self._finished_count()
        if self._entries.has_load(load_no):
            self._resume(load_no, source, write)
            load_no += 1

        entries = (
            self._open_entries(source)
            if load_no
            else _build_ledger_entries(source.rows)
        )
        for batch_ids, is_allowlist in ((exclude, False), (only, True)):
            if batch_ids is not None:
                entries = entries.join(
                    batch_ids.withColumn("is_listed", lit(True)), "batch_id", "left"
                )
                is_deferred = (col("state") == _TAKEN) & (
                    col("is_listed").isNotNull() != is_allowlist
                )
                entries = entries.withColumn(
                    "state", when(is_deferred, _WAITING).otherwise(col("state"))
                )
                entries = entries.drop("is_listed")
        with persisted(
            entries.filter(col("is_new") | (col("state") == _TAKEN))
        ) as claim:
            self._complete(claim, load_no, source, write)

    def finished_batches(self) -> DataFrame:
        """Return the ``record_count`` per ``batch_id`` across all finished loads."""
        if not (load_count := self._finished_count()):
            return self._finished.spark.createDataFrame(
                [], "batch_id string, record_count long"
            )
        processed = self._entries.read(range(load_count)).filter(col("state") == _TAKEN)
        return processed.groupBy("batch_id").agg(
            F.sum("row_count").alias("record_count")
        )

    def _finished_count(self) -> int:
        return sum(name.isdigit() for name in self._finished.names())

    def _open_entries(self, source: BatchInput) -> DataFrame:
        """Return the entries for new files, plus the entries of tracked files that are still deferred."""
        entries = self._entries.read()
        tracked_files = {file for (file,) in entries.select(FILE).distinct().collect()}
        file_exists = ~col(FILE).isin(list(tracked_files - source.files))
        processed = entries.filter(col("state") != _WAITING)
        deferred = entries.filter(file_exists & (col("state") == _WAITING)).join(
            processed, _ENTRY, "left_anti"
        )
        new_entries = _build_ledger_entries(
            source.of_files(source.files - tracked_files)
        )
        if not tracked_files <= source.files:
            sign = (col("state") == _TAKEN).cast("int") - file_exists.cast("int")
            missing_counts = processed.groupBy("batch_id").agg(
                F.sum(col("row_count") * sign).alias("lost_rows")
            )
            new_entries = _flag_moved_batches(
                new_entries, missing_counts.filter("lost_rows > 0")
            )
            if not source.files:
                new_entries = new_entries.filter(col("state") != _MOVED)
        return new_entries.unionByName(
            deferred.withColumns({"state": lit(_TAKEN), "is_new": lit(False)})
        )

    def _complete(
        self,
        claim: DataFrame,
        load_no: int,
        source: BatchInput,
        write: Callable[[Load], object],
    ) -> None:
        is_claimed = col("state") == _TAKEN
        files, row_count, claims_whole_files = claim.agg(
            collect_set(when(is_claimed, col(FILE))),
            F.sum(when(is_claimed, col("row_count"))),
            bool_and(is_claimed & col("is_new")),
        ).first()
        if claims_whole_files is None:
            return
        self._entries.append(
            claim.select(*_ENTRY, "row_count", "state").hint("rebalance"), load_no
        )
        df = source.of_files(files)
        if not claims_whole_files or (load_no and not source.files):
            df = lookup_join(
                df, self._taken(load_no).select(*_ENTRY), _ENTRY, "left_semi"
            )
        self._finish(Load(df.drop(FILE), load_no, row_count or 0), write)

    def _resume(
        self, load_no: int, source: BatchInput, write: Callable[[Load], object]
    ) -> None:
        claimed = self._taken(load_no)
        files, row_count = claimed.agg(collect_set(FILE), F.sum("row_count")).first()
        if set(files) <= source.files:
            df = lookup_join(
                source.of_files(files), claimed.select(*_ENTRY), _ENTRY, "left_semi"
            )
        else:
            df = lookup_join(
                source.rows,
                claimed.select("batch_id").distinct(),
                "batch_id",
                "left_semi",
            )
            if df.count() != row_count:
                raise ChangedBatchError(
                    f"the batches of the interrupted load {load_no} have changed"
                )
        self._finish(Load(df.drop(FILE), load_no, row_count or 0), write)

    def _taken(self, load_no: int) -> DataFrame:
        return self._entries.read_load(load_no).filter(col("state") == _TAKEN)

    def _finish(self, load: Load, write: Callable[[Load], object]) -> None:
        if load.row_count:
            write(load)
        self._finished.write_text(str(load.number), datetime.now(UTC).isoformat())


def _build_ledger_entries(df: DataFrame) -> DataFrame:
    entries = df.groupBy(*_ENTRY).agg(count("*").alias("row_count"))
    return entries.withColumns({"state": lit(_TAKEN), "is_new": lit(True)})


def _flag_moved_batches(new_entries: DataFrame, missing_counts: DataFrame) -> DataFrame:
    """Mark new entries as moved if their batch has ``lost_rows``: rows processed from files that no longer exist."""
    counts = (
        new_entries.groupBy("batch_id")
        .agg(F.sum("row_count").alias("found_rows"))
        .join(missing_counts, "batch_id")
    )
    if changed := counts.filter("found_rows != lost_rows").first():
        raise ChangedBatchError(
            f"batch {changed.batch_id!r} was rewritten with {changed.found_rows} rows in place of {changed.lost_rows}"
        )
    state = when(col("lost_rows").isNull(), _TAKEN).otherwise(_MOVED)
    return (
        new_entries.join(missing_counts, "batch_id", "left")
        .withColumn("state", state)
        .drop("lost_rows")
    )
