"""Fault injection for restart tests: fail a job immediately after each durable write."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillhouse.sources.folders import Folder


class SimulatedStop(Exception):
    pass


class FailureInjector:
    def __init__(self, write_rows: Callable):
        self._write_rows = write_rows
        self._watched: set[str] = set()

    def write_rows(self, folder: Folder, *args):
        result = self._write_rows(folder, *args)
        if f"{folder.path}/".removeprefix("file:").startswith(tuple(self._watched)):
            raise SimulatedStop(folder.path)
        return result

    def run_through(self, job: Callable[[], DataFrame], work_dir) -> DataFrame:
        """Retry a job until no writes remain, failing each attempt after its first write under ``work_dir``."""
        self._watched.add(f"{work_dir}/")
        try:
            for attempt in range(60):
                try:
                    result = job()
                except SimulatedStop:
                    continue
                except StreamingQueryException as error:
                    if SimulatedStop.__name__ not in str(error):
                        raise
                else:
                    assert attempt, "the job never wrote anything"
                    return result
            raise AssertionError("the job makes no progress between stops")
        finally:
            self._watched.remove(f"{work_dir}/")
