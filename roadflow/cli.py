"""Command-line interface with one subcommand per job. The exit status is 0 on success and 1 on failure."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadflow.functions.times import DayRange
from roadflow.jobs import aggregate, chains, export, ingest, learn, load, streams
from roadflow.operators.event_reports import raw_store_reports
from roadflow.operators.geojson import find_document_violations
from roadflow.operators.hourly_reports import standard_reports
from roadflow.plans.catalog import all_queries
from roadflow.schemas import ROAD, ROAD_REMOVAL
from roadflow.session import build_session
from roadflow.settings import ENVIRONMENT_PREFIX, Settings
from roadflow.sources import map_files
from roadflow.sources.database import READINGS, ROADS, STATISTICS
from roadflow.sources.raw_store import (
    find_malformed_files,
    open_raw_store,
    register_table,
)

logger = logging.getLogger("roadflow")

_ROWS_PER_PAGE = 1000
_CONTROL_CHAR_ESCAPES = {code: repr(chr(code)).strip("'") for code in range(ord(" "))}


def _parse_day_range(text: str) -> DayRange:
    first, last = text.split("..")
    return DayRange(
        date.fromisoformat(first) if first else date.min,
        date.fromisoformat(last) if last else date.max,
    )


# Maps each command parameter other than ``spark`` and ``settings`` to its argparse name and options.
ARGUMENTS = {
    "first": (
        "first",
        {"type": date.fromisoformat, "help": "first day, as yyyy-mm-dd"},
    ),
    "last": ("last", {"type": date.fromisoformat, "help": "last day, included"}),
    "days": (
        "--days",
        {
            "type": _parse_day_range,
            "help": "FIRST..LAST, either of which may be left out; default: all",
        },
    ),
    "cutoff": (
        "cutoff",
        {"type": date.fromisoformat, "help": "first day that stays in the raw store"},
    ),
    "held_out_from": (
        "held_out_from",
        {"type": date.fromisoformat, "help": "first day kept for testing"},
    ),
    "until": (
        "--until",
        {
            "type": datetime.fromisoformat,
            "help": "last hour in UTC; default: the latest",
        },
    ),
    "job": (
        "job",
        {
            "choices": list(streams.STREAMS),
            "metavar": "job",
            "help": "one of: %(choices)s",
        },
    ),
    "every": (
        "--every",
        {"help": "batch interval, such as '1 minute'; default: stop after the backlog"},
    ),
    "path": ("path", {"help": "file or folder to read"}),
    "name": (
        "name",
        {
            "choices": list(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    ),
    "data_dir": ("data_dir", {"help": "folder with one NAME.parquet per table"}),
}


def create_tables(spark: SparkSession, settings: Settings) -> None:
    """Create the road, event and statistics tables if they do not exist."""
    settings.database(spark).create_tables()


def import_roads(spark: SparkSession, settings: Settings, path: str) -> None:
    """Import roads from a CSV or Parquet file, skipping those already registered."""
    load.import_roads(spark, settings, _read_input_file(spark, path, ROAD))


def remove_roads(spark: SparkSession, settings: Settings, path: str) -> None:
    """Delete the roads listed in a CSV or Parquet file, along with their statistics."""
    load.remove_roads(spark, settings, _read_input_file(spark, path, ROAD_REMOVAL))


def stream(
    spark: SparkSession, settings: Settings, job: str, every: str | None
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    streams.start_stream(spark, settings, job, every).awaitTermination()


def register_raw(spark: SparkSession, settings: Settings) -> None:
    """Register the raw store as an external table and discover new partitions."""
    register_table(spark, settings.raw_table, settings.raw_path)


def report_raw(
    spark: SparkSession, settings: Settings, days: DayRange | None
) -> DataFrame:
    """Run the three event-level reports on the raw store."""
    register_raw(spark, settings)
    return raw_store_reports(spark, settings.raw_table, days).orderBy("report", "label")


def aggregate_raw(
    spark: SparkSession, settings: Settings, days: DayRange | None
) -> None:
    """Aggregate the raw store into the curated table."""
    register_raw(spark, settings)
    aggregate.aggregate_raw_table(spark, settings, days)


def check_raw(spark: SparkSession, settings: Settings) -> DataFrame:
    """List raw store files that contain malformed lines or unknown fields."""
    return find_malformed_files(spark, settings.raw_path)


def compact(
    spark: SparkSession, settings: Settings, first: date, last: date
) -> DataFrame:
    """Compact a date range of the raw store into gzip files, dropping exact duplicates."""
    return ingest.compact_raw_store(
        spark, settings, (first.isoformat(), last.isoformat())
    )


def backfill(spark: SparkSession, settings: Settings, first: date, last: date) -> None:
    """Backfill a date range of the curated table from the raw store."""
    aggregate.backfill_curated(
        spark, settings, open_raw_store(spark, settings.raw_path).read(), first, last
    )


def load_events(
    spark: SparkSession, settings: Settings, first: date, last: date
) -> None:
    """Append a date range of the raw store to the events table."""
    events = open_raw_store(spark, settings.raw_path).read_range(
        first.isoformat(), last.isoformat()
    )
    load.load_readings(spark, settings, events)


def replace_recent(
    spark: SparkSession, settings: Settings, until: datetime | None
) -> None:
    """Recompute the most recent hours of the statistics table from the events table."""
    aggregate.replace_recent_hours(
        spark, settings, settings.database(spark).read(READINGS), until
    )


def refresh(spark: SparkSession, settings: Settings) -> None:
    """Incrementally update the running statistics with events added since the last run."""
    statistics_table = aggregate.running_statistics(
        spark, settings.path("running_statistics")
    )
    aggregate.refresh_statistics(
        settings.database(spark).read(READINGS), statistics_table
    )


def report(spark: SparkSession, settings: Settings) -> DataFrame:
    """Run the three hourly reports on the statistics table."""
    return standard_reports(settings.database(spark).read(STATISTICS))


def export_map(spark: SparkSession, settings: Settings) -> None:
    """Write the map as one validated GeoJSON document."""
    export.export_map(*_read_roads_and_statistics(spark, settings), settings)


def export_tiles(spark: SparkSession, settings: Settings) -> None:
    """Write the map as one GeoJSON document per day and tile."""
    export.export_tiles(*_read_roads_and_statistics(spark, settings), settings)


def export_histories(spark: SparkSession, settings: Settings) -> None:
    """Write one nested record per road with its hourly history."""
    export.export_histories(*_read_roads_and_statistics(spark, settings), settings)


def check_map(spark: SparkSession, path: str) -> DataFrame:
    """Validate the structure of GeoJSON files and list the violations."""
    return find_document_violations(map_files.read_documents(spark, path))


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a dataset directory."""
    return all_queries()[name](spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "run": chains.aggregate_and_report,
    "raw-to-database": chains.raw_store_to_database,
    "feeds-to-map": chains.feeds_to_map,
    "create-tables": create_tables,
    "import-roads": import_roads,
    "remove-roads": remove_roads,
    "ingest": ingest.ingest_feeds,
    "stream": stream,
    "register-raw": register_raw,
    "check-raw": check_raw,
    "compact": compact,
    "archive": ingest.archive_expired,
    "load-events": load_events,
    "aggregate": aggregate.aggregate_hourly,
    "aggregate-raw": aggregate_raw,
    "backfill": backfill,
    "load": load.load_curated,
    "replay-quarantine": load.replay_quarantine,
    "replace-recent": replace_recent,
    "refresh": refresh,
    "report": report,
    "report-raw": report_raw,
    "export-map": export_map,
    "export-tiles": export_tiles,
    "export-histories": export_histories,
    "check-map": check_map,
    "train": learn.train_forecasts,
    "forecast": learn.forecast,
    "fill-counts": learn.fill_counts,
    "incidents": learn.find_incidents,
    "query": query,
}


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = COMMANDS[args["command"]]
    parameters = inspect.signature(command).parameters
    if "settings" in parameters:
        try:
            args["settings"] = Settings.load(os.environ, args)
        except ValueError as error:
            parser.error(str(error))
    args["spark"] = SparkSession.getActiveSession() or build_session(
        f"roadflow {args['command']}"
    )
    try:
        _output_result(
            command(**{name: args[name] for name in parameters}), args.get("output")
        )
    except Exception:
        logger.exception("Command '%s' failed", args["command"])
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadflow", description="Road-traffic data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description, signature = inspect.getdoc(command), inspect.signature(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for flag, options in (
            ARGUMENTS[name] for name in signature.parameters if name in ARGUMENTS
        ):
            subparser.add_argument(flag, **options)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder for the whole result as Parquet"
            )
        if "settings" in signature.parameters:
            group = subparser.add_argument_group(
                "settings", f"Also read from {ENVIRONMENT_PREFIX}<NAME>."
            )
            for setting in fields(Settings):
                group.add_argument(f"--{setting.name.replace('_', '-')}")
    return parser


def _output_result(result: object, output_path: str | None) -> None:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        _print_all_rows(result)


def _print_all_rows(df: DataFrame) -> None:
    """Print all rows in pages, fetching one partition at a time to the driver."""
    rows = df.toLocalIterator()
    page = [df.columns, *islice(rows, _ROWS_PER_PAGE)]
    while page:
        cells = [
            [
                "NULL" if value is None else str(value).translate(_CONTROL_CHAR_ESCAPES)
                for value in row
            ]
            for row in page
        ]
        widths = [max(map(len, column)) for column in zip(*cells)]
        print("\n".join(f"|{'|'.join(map(str.ljust, row, widths))}|" for row in cells))
        page = list(islice(rows, _ROWS_PER_PAGE))


def _read_input_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema)
    return (
        reader.csv(path, header=True, escape='"')
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def _read_roads_and_statistics(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    database = settings.database(spark)
    return database.read(ROADS), database.read(STATISTICS)
