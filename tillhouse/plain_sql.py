"""Reference DuckDB queries that define each job's expected output.

Each query is stored next to its job's module, in a file named after the job. The queries favour clarity over speed,
and the tests compare job output against them. They expect the shop's tables to be registered as views of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_shop_views(query: str) -> str:
    """Prepend the shared views, such as ``current_orders``, to make a query self-contained."""
    views_sql = (files("tillhouse.sources") / "shop_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}SELECT * FROM (\n{query})"


def plain_sql(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None if its output cannot be expressed in SQL."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return (
        with_shop_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
