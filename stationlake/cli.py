"""Command-line interface for batch jobs, streaming jobs and named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationlake.catalog import get_named_queries
from stationlake.plans.climate.station_report import write_station_report
from stationlake.plans.dependency.report import write_dependency_report
from stationlake.plans.models.rainfall import write_rainfall_report
from stationlake.plans.quality.homogenisation import homogenise
from stationlake.plans.quality.screening import write_screened_analysis
from stationlake.plans.storage import archive, deliveries, ingest, nightly, refresh
from stationlake.session import build_session
from stationlake.sources.publish import compute_provenance, publish
from stationlake.sources.schemas import DAILY_WEATHER, OBSERVATION_FEED
from stationlake.sources.scratch import scratch_scope
from stationlake.sources.tables import table_path
from stationlake.streaming import feed_health
from stationlake.streaming.ingest import start_archiving
from stationlake.streaming.latest_readings import start_latest_readings
from stationlake.streaming.monthly_means import start_monthly_means
from stationlake.streaming.rainfall_scoring import start_rainfall_scoring
from stationlake.streaming.record_alerts import start_record_alerts
from stationlake.streaming.runner import watch_csv, watch_parquet
from stationlake.streaming.station_days import start_station_days

# Each job's parameters after the SparkSession become its CLI arguments and options.
BATCH_JOBS = {
    "load-csv": ingest.load_csv,
    "copy-to-orc": ingest.copy_to_orc,
    "time-formats": ingest.time_formats,
    "load-and-summarise": ingest.load_and_summarise,
    "quarantine": deliveries.quarantine,
    "reconcile": deliveries.reconcile,
    "partition-by-month": archive.partition_by_month,
    "merge-feed": archive.merge_feed,
    "refresh-days": refresh.refresh_days,
    "nightly-update": nightly.update_archive,
    "dependency-report": write_dependency_report,
    "station-report": write_station_report,
    "rainfall-report": write_rainfall_report,
    "screened-analysis": write_screened_analysis,
    "homogenise": homogenise,
}

_watch_feed = partial(watch_parquet, schema=OBSERVATION_FEED)

# Maps each command to its source stream reader and the function that starts its query.
STREAMING_JOBS = {
    "stream-csv": (watch_csv, start_archiving),
    "stream-station-days": (_watch_feed, start_station_days),
    "stream-monthly-means": (_watch_feed, start_monthly_means),
    "stream-latest-readings": (_watch_feed, start_latest_readings),
    "stream-hourly-quality": (_watch_feed, feed_health.start_hourly_quality),
    "stream-sessions": (_watch_feed, feed_health.start_reporting_sessions),
    "stream-late-messages": (_watch_feed, feed_health.start_late_messages),
    "stream-record-alerts": (_watch_feed, start_record_alerts),
    "stream-rainfall": (
        partial(watch_parquet, schema=DAILY_WEATHER),
        start_rainfall_scoring,
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one CLI command, building a SparkSession if ``spark`` is not provided."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32} {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stationlake").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    if args.command in STREAMING_JOBS:
        read_stream, start = STREAMING_JOBS[args.command]
        start(
            read_stream(spark, args.source), **_get_job_kwargs(start, args)
        ).awaitTermination()
    else:
        with scratch_scope():
            _run_batch(spark, args).show(args.rows, truncate=40)


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command in BATCH_JOBS:
        job = BATCH_JOBS[args.command]
        return job(spark, **_get_job_kwargs(job, args))
    result_df = get_named_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result_df
    provenance = compute_provenance(spark, args.name, table_path(args.data_dir, "*"))
    return publish(result_df, args.output, origin=provenance)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a data folder."
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a folder to write the whole result to, as Parquet"
    )

    for name, job in BATCH_JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for param in _get_job_parameters(job).values():
            job_parser.add_argument(
                param.name if param.default is param.empty else f"--{param.name}"
            )

    for name, (_, start) in STREAMING_JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(start), description=inspect.getdoc(start)
        )
        required = [
            p.name for p in _get_job_parameters(start).values() if p.default is p.empty
        ]
        for arg_name in ("source", *required):
            job_parser.add_argument(arg_name)
        job_parser.add_argument(
            "--interval", help='keep running, with a batch every, say, "1 minute"'
        )
        if "horizon" in _get_job_parameters(start):
            job_parser.add_argument(
                "--horizon", help='drop messages later than, say, "7 days"'
            )
    return parser


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession or streaming DataFrame."""
    return dict(list(inspect.signature(job).parameters.items())[1:])


def _get_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, str]:
    return {
        name: value
        for name, value in vars(args).items()
        if name in _get_job_parameters(job)
    }


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
