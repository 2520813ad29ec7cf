"""Ingest, clean, publish and analyse motor-racing timing data."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from gridlake.entities import DRIVERS, ENTITIES
from gridlake.plans import bronze, export, gold, season, silver
from gridlake.plans.incremental import DriverTable, ResultsTable, SilverTable
from gridlake.plans.ingest import SeasonIngest
from gridlake.plans.recurring import RecurringLoad
from gridlake.reports import FEED_REPORTS, LANDING_REPORTS, REPORTS
from gridlake.session import build_session
from gridlake.settings import (
    DEFAULT_SEASON,
    GOLD_DATABASE,
    SILVER_DATABASE,
    MissingSettingError,
    require_settings,
)
from gridlake.sources.feeds import open_feeds, filter_feeds_by_session
from gridlake.sources.landing import Landing
from gridlake.storage.database import Database
from gridlake.streaming import laps, pit_stops, positions

LIVE_TABLES = {
    "laps": laps.LiveLaps,
    "lap_figures": laps.LiveLapStats,
    "track_activity": laps.LiveTrackActivity,
    "track_runs": laps.LiveTrackRuns,
    "classification": positions.LiveClassification,
    "team_pit_figures": pit_stops.LiveTeamPitStats,
    "out_laps": pit_stops.LiveOutLaps,
}

_ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

# Settings shared by all commands, as (name, default, help text).
_SETTINGS = (
    ("source", None, "folder of the raw feed tables"),
    ("landing", None, "folder of the landed JSON files"),
    ("season", DEFAULT_SEASON, "year to work on"),
    (
        "warehouse",
        None,
        "folder of the databases, if the catalog should not choose one",
    ),
    ("silver-database", SILVER_DATABASE, "database of the cleaned tables"),
    ("gold-database", GOLD_DATABASE, "database of the analytical tables"),
    ("table-format", "parquet", "format of the published tables"),
    ("buckets", 0, "number of buckets by car in the published tables, 0 for none"),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridlake").setLevel(logging.INFO)
    try:
        require_settings(**{name: getattr(options, name) for name in options.needs})
        if (result_df := options.command(options)) is not None:
            _output_result(result_df, options)
    except (MissingSettingError, FileNotFoundError) as error:
        parser.error(str(error))


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _open_database(options: Namespace, name: str) -> Database:
    return Database(
        build_session(), name, options.warehouse, options.table_format, options.buckets
    )


def _open_databases(options: Namespace) -> tuple[Database, Database]:
    return _open_database(options, options.silver_database), _open_database(
        options, options.gold_database
    )


def _ingest(options: Namespace) -> DataFrame:
    """Ingest a season's calendar and the feeds of its finished races."""
    paths = options.source, options.landing
    job = SeasonIngest(build_session(), *paths, options.season, options.as_of)
    if options.resume:
        return job.resume()
    return job.run_by_race() if options.by_race else job.run()


def _silver(options: Namespace) -> DataFrame:
    """Publish the five silver tables from a season's landed files."""
    silver_db = _open_database(options, options.silver_database)
    return silver.bronze_to_silver(
        silver_db.spark, options.landing, options.season, silver_db
    )


def _gold(options: Namespace) -> DataFrame:
    """Publish the four gold tables and the circuit dimension from the silver tables."""
    gold.dim_circuits(build_session(), *_open_databases(options))
    return gold.silver_to_gold(build_session(), *_open_databases(options))


def _rebuild(options: Namespace) -> DataFrame:
    """Publish silver and gold from a season's landed files. Also restarts an interrupted run."""
    databases = _open_databases(options)
    return season.season_end_to_end(
        build_session(), options.landing, options.season, *databases
    )


def _season(options: Namespace) -> DataFrame:
    """Ingest a season, then publish silver and gold from the landed files."""
    ingest_args = options.source, options.landing, options.season, options.as_of
    return season.season_source_to_gold(
        build_session(), *ingest_args, *_open_databases(options)
    )


def _load(options: Namespace) -> DataFrame:
    """Incrementally merge newly landed files into stored silver tables, then publish gold."""
    gold_db = _open_database(options, options.gold_database)
    landing = Landing(gold_db.spark, options.landing)
    return RecurringLoad(landing, options.season, options.folder, gold_db).run()


def _mirror(options: Namespace) -> DataFrame:
    """Copy the landed files, packed or not, into a folder tree and list its contents."""
    return bronze.mirror_landing(
        Landing(build_session(), options.landing).files(), options.target
    )


def _convert(options: Namespace) -> DataFrame:
    """Convert the landed JSON files to Parquet, partitioned by season and round."""
    return bronze.bronze_parquet_layout(
        build_session(), options.landing, options.target
    )


def _pack(options: Namespace) -> None:
    """Compact the landed files into one table that acts as a landing folder and is fast to list."""
    bronze.pack_landing(build_session(), options.landing, options.target)


def _export(options: Namespace) -> DataFrame:
    """Export results, standings and circuits as JSON, from the feeds if given, else from silver."""
    source = options.source or _open_database(options, options.silver_database)
    return export.race_results_export(build_session(), source, options.target)


def _merge(options: Namespace) -> DataFrame:
    """Merge a batch of newly ingested records into a stored table."""
    spark = build_session()
    batch = open_feeds(spark, options.batch)
    if options.table == gold.RACE_RESULTS:
        require_settings(source=options.source)
        return ResultsTable(spark, options.folder).refresh(options.source, batch)
    if options.table == gold.DIM_DRIVERS:
        return DriverTable(spark, options.folder).merge(batch(DRIVERS))
    entity = _ENTITY_BY_NAME[options.table]
    return SilverTable(spark, options.folder, entity).merge(batch(entity))


def _stream_live_table(options: Namespace) -> DataFrame:
    """Stream new files into a live table as they arrive."""
    setting = "landing" if options.table == "laps" else "source"
    require_settings(**{setting: getattr(options, setting)})
    table = LIVE_TABLES[options.table](
        build_session(), getattr(options, setting), options.folder
    )
    if options.every:
        table.start(processingTime=options.every).awaitTermination()
    return table.catch_up()


def _run_sql(options: Namespace) -> DataFrame:
    """Run a SQL statement against the published tables."""
    for database in _open_databases(options):
        database.register_tables()
    return build_session().sql(options.statement)


def _report(options: Namespace) -> DataFrame:
    """Run a report on the landed files, on the feeds or, without a source, on the silver tables."""
    report = REPORTS[options.name]
    database = _open_database(options, options.silver_database)
    source = options.source or database
    if report in FEED_REPORTS or options.session:
        require_settings(source=options.source)
    if options.session:
        source = filter_feeds_by_session(
            open_feeds(database.spark, source), *options.session
        )
    if report in LANDING_REPORTS:
        require_settings(landing=options.landing)
        source = options.landing
    kwargs = dict(
        into=database, season=options.season, year=options.season, as_of=options.as_of
    )
    accepted_params = kwargs.keys() & inspect.signature(report).parameters.keys()
    return report(
        database.spark, source, **{name: kwargs[name] for name in accepted_params}
    )


def _list_reports(options: Namespace) -> None:
    """List the reports."""
    for name, report in REPORTS.items():
        print(f"{name:28} {_get_docstring_summary(report)}")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    for name, default, help_text in _SETTINGS:
        env_var = f"GRIDLAKE_{name.upper().replace('-', '_')}"
        common_parser.add_argument(
            f"--{name}",
            type=int if isinstance(default, int) else str,
            default=os.environ.get(env_var, default),
            help=f"{help_text} (${env_var}; now %(default)s)",
        )
    common_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO instant before which a race must have ended to count as finished (default: now)",
    )
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )

    parser = ArgumentParser(prog="gridlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *required_settings: str
    ) -> ArgumentParser:
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(command=command, needs=required_settings)
        return subparser

    ingest = add_command("ingest", _ingest, "source", "landing")
    ingest.add_argument(
        "--resume", action="store_true", help="land only what is still absent"
    )
    ingest.add_argument(
        "--by-race", action="store_true", help="report each race, failures too"
    )
    add_command("silver", _silver, "landing")
    add_command("gold", _gold)
    add_command("rebuild", _rebuild, "landing")
    add_command("season", _season, "source", "landing")
    add_command("load", _load, "landing").add_argument(
        "folder", help="folder of the stored tables"
    )
    add_command("mirror", _mirror, "landing").add_argument(
        "target", help="folder for the copy"
    )
    add_command("convert", _convert, "landing").add_argument(
        "target", help="folder for the Parquet files"
    )
    add_command("pack", _pack, "landing").add_argument(
        "target", help="folder for the packed table"
    )
    add_command("export", _export).add_argument(
        "target", help="folder for the JSON files"
    )
    merge = add_command("merge", _merge)
    merge.add_argument(
        "table", choices=[*_ENTITY_BY_NAME, gold.DIM_DRIVERS, gold.RACE_RESULTS]
    )
    merge.add_argument("batch", help="folder of feed tables with the new rows")
    merge.add_argument("folder", help="folder of the stored table")
    follow = add_command("follow", _stream_live_table)
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument("folder", help="folder of the table and its checkpoint")
    follow.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    add_command("sql", _run_sql).add_argument("statement")
    report = add_command("report", _report)
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--session", type=int, nargs="+", help="read only these sessions' feeds"
    )
    add_command("reports", _list_reports)
    return parser
