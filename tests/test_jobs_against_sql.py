"""Tests that every job with a reference SQL query returns the same results as that query."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import NO_BROADCAST
from tillhouse.jobs import all_jobs
from tillhouse.plain_sql import plain_sql

JOBS = all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if plain_sql(job)]

# This time zone has a fractional-hour UTC offset and a DST transition within the edge-case dataset's date range.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(name, side_by_side, session_with, data_dir):
    folder = str(data_dir / "sf0.01")
    side_by_side(
        lambda name: assert_matches_sql(
            JOBS[name](session_with({}), folder), JOBS[name], folder
        )
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_salted_joins_in_non_utc_timezone(
    name, side_by_side, session_with, awkward_shop
):
    def check_job(name):
        assert_matches_sql(
            JOBS[name](session_with(NO_BROADCAST | NON_UTC_CONF), awkward_shop),
            JOBS[name],
            awkward_shop,
        )

    side_by_side(check_job)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(name, side_by_side, session_with, empty_shop):
    def check_job(name):
        result = JOBS[name](
            session_with({"spark.sql.shuffle.partitions": "1"}), empty_shop
        )
        if name in JOBS_WITH_REFERENCE_SQL:
            assert_matches_sql(result, JOBS[name], empty_shop)
        else:
            assert result.collect() == []

    side_by_side(check_job)
