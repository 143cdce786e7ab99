"""CLI entry point: ``tillhouse <job> <table directory> [options]``. Job keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any, get_type_hints

from pyspark.sql import SparkSession

from tillhouse.jobs import Job, all_jobs
from tillhouse.session import build_session
from tillhouse.sources.shop import Source, table_paths
from tillhouse.sources.streams import Pace, read_kafka_frames

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(args.job.__name__, args.master, dict(args.conf))
    options = {name: getattr(args, name) for name in _get_job_options(args.job)}
    if _is_streaming_job(args.job):
        options["pace"] = Pace(args.every, args.files_per_batch)
    result_df = args.job(spark, _build_source(spark, args), **options)

    if args.explain:
        result_df.explain("formatted")
    if args.output:
        result_df.write.format(args.format).option("header", True).save(args.output)
    else:
        result_df.show(args.show, truncate=60)


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    tables = table_paths(args.source) | dict(args.table)
    if args.kafka:
        tables["order_frames"] = read_kafka_frames(
            spark, *args.kafka, dict(args.kafka_option)
        )
    return tables


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run one job on a shop's order tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    common_parser = _build_common_parser()
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(job=job)
        job_group = job_parser.add_argument_group("options of this job")
        type_hints = get_type_hints(job)
        for option, default in _get_job_options(job).items():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type_hints[option], {})
            job_group.add_argument(
                f"--{option.replace('_', '-')}",
                default=default,
                help=_format_default_help(default),
                **kwargs,
            )
        if _is_streaming_job(job):
            job_group.add_argument(
                "--every",
                help="keep running, with a micro-batch this often, such as '30 seconds'",
            )
            job_group.add_argument(
                "--files-per-batch", type=int, help="input files in one micro-batch"
            )
    return parser


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("source", help="folder that holds each table as <name>.parquet")
    parser.add_argument(
        "--table", help="read one table from another path", **key_value_kwargs
    )
    parser.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="read order_frames from a topic",
    )
    parser.add_argument(
        "--kafka-option", help="an option of Spark's Kafka source", **key_value_kwargs
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--output",
        help="new folder to write the result to, instead of showing its first rows",
    )
    parser.add_argument(
        "--format", default="parquet", help="format of --output (default: parquet)"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to show (default: 20)"
    )
    parser.add_argument(
        "--explain", action="store_true", help="print the result's plan"
    )
    return parser


def _format_default_help(default: Any) -> str | None:
    return None if default in (None, ()) else f"default: {default}"


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _get_job_options(job: Job) -> dict[str, Any]:
    return {
        name: default
        for name, default in (job.__kwdefaults__ or {}).items()
        if name != "pace"
    }


def _is_streaming_job(job: Job) -> bool:
    return "pace" in (job.__kwdefaults__ or {})
