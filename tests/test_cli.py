"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.shops import make_order, record, write_shop
from tillhouse.cli import main
from tillhouse.jobs import all_jobs


@pytest.fixture
def shop(spark, tmp_path) -> str:
    return write_shop(
        tmp_path / "shop",
        bronze_orders=[record(make_order("long", lines=5, customer_id="ada"))],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_job_keyword_arguments_are_exposed_as_cli_options(shop, capsys):
    main(["detect_fraud_bursts", shop, "--no-save"])
    assert "ada" not in capsys.readouterr().out
    main(["detect_fraud_bursts", shop, "--no-save", "--limit", "4", "--explain"])
    stdout = capsys.readouterr().out
    assert "ada" in stdout and "Physical Plan" in stdout


def test_stages_run_individually_by_number(spark, shop, tmp_path, caplog):
    work_dir_args = ["--work-dir", str(tmp_path / "lake")]
    main(["run_etl_stages", shop, *work_dir_args, "--stages", "1"])
    main(
        [
            "run_etl_stages",
            shop,
            *work_dir_args,
            "--stages",
            "2",
            "--output",
            str(tmp_path / "summary"),
            "--format",
            "json",
        ]
    )

    assert spark.read.json(str(tmp_path / "summary")).select(
        "country", "line_count"
    ).collect() == [("Unknown", 5)]
    assert (
        "rows_read=1, rows_written=5" in caplog.text
        and "rows_read=5, rows_written=5" in caplog.text
    )
    with pytest.raises(ValueError, match="unknown stage 3"):
        main(["run_etl_stages", shop, *work_dir_args, "--stages", "3"])


def test_table_option_overrides_table_path(shop, empty_shop, capsys):
    table_override = f"bronze_orders={shop}/bronze_orders.parquet"
    main(
        [
            "stream_dedup_orders",
            empty_shop,
            "--table",
            table_override,
            "--files-per-batch",
            "1",
        ]
    )
    assert "ada" in capsys.readouterr().out


def test_conf_option_without_value_is_rejected(shop, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["customer_segments", shop, "--conf", "spark.app.name"])
    assert "expected NAME=VALUE" in capsys.readouterr().err
