"""Load time-and-attendance exports into a store of Parquet tables, and report on them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.feeds import FEEDS
from shiftledger.functions.dates import FISCAL_YEAR_SETTING, current_fiscal_start
from shiftledger.operators.cleaning import as_export_rows, since
from shiftledger.operators.ordering import assign_seq
from shiftledger.plans.backfill import WIDE_SEARCH, Search, backfill
from shiftledger.plans.catalog import publish_to_catalog
from shiftledger.plans.daily import RunOptions, run_daily, run_on_exports
from shiftledger.plans.deliveries import load_with_lineage, build_report_as_of, withdraw
from shiftledger.plans.history import archive_before, dedup_table, select_source_columns
from shiftledger.plans.incremental import catch_up_derived
from shiftledger.plans.migrate import import_history, read_lookup, rename_to_headers
from shiftledger.plans.restate import restate_fiscal_years
from shiftledger.plans.retention import erase_inactive_staff
from shiftledger.plans.verify import outdated_days
from shiftledger.schemas import CUTOFF
from shiftledger.session import build_session
from shiftledger.sources.extracts import publish_extracts
from shiftledger.sources.store import Store
from shiftledger.sources.table import Table
from shiftledger.streaming.merged import start_report_stream


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print what it did as one line of JSON."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shiftledger").setLevel(logging.INFO)
    spark = build_session()
    if options.fiscal_year_start:
        spark.conf.set(FISCAL_YEAR_SETTING, options.fiscal_year_start)
    print(json.dumps(options.command(spark, options)))


def _run(spark: SparkSession, options: argparse.Namespace) -> dict:
    """load the landed workbooks, merge the histories and replace the report"""
    chosen = RunOptions(
        **{field.name: getattr(options, field.name) for field in fields(RunOptions)}
    )
    return asdict(
        run_daily(Store(spark, options.store), options.landing, options.lookup, chosen)
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> dict:
    """run the same job on two Parquet tables that hold the exports' cells under their own headers"""
    sheets = {
        feed: assign_seq(spark.read.parquet(getattr(options, feed.table)))
        for feed in FEEDS
    }
    exports = {feed: as_export_rows(feed, sheet) for feed, sheet in sheets.items()}
    return asdict(
        run_on_exports(
            Store(spark, options.store), exports, read_lookup(spark, options.lookup)
        )
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    """keep the report current from two folders in which raw export rows arrive as Parquet"""
    store = Store(spark, options.store)
    lookup = read_lookup(spark, options.lookup)
    raw = [
        spark.readStream.schema(feed.export_schema).parquet(
            getattr(options, feed.table)
        )
        for feed in FEEDS
    ]
    start_report_stream(store, *raw, lookup, every=options.every).awaitTermination()
    return {"report_rows": store.report.count()}


def _import(spark: SparkSession, options: argparse.Namespace) -> dict:
    """add existing history tables, whose columns may go by the exports' headers"""
    store = Store(spark, options.store)
    return {
        feed.table: import_history(store, feed, getattr(options, feed.table))
        for feed in FEEDS
    }


def _dedup(spark: SparkSession, options: argparse.Namespace) -> dict:
    """remove repeats from both histories, and gather their loads into one"""
    store = Store(spark, options.store)
    return {
        feed.table: asdict(
            dedup_table(_require_table(store.history(feed)), feed.derive)
        )
        for feed in FEEDS
    }


def _archive(spark: SparkSession, options: argparse.Namespace) -> dict:
    """move the work days before a new cutoff to the archive"""
    store = Store(spark, options.store)
    return {feed.table: archive_before(store, feed, options.cutoff) for feed in FEEDS}


def _deliver(spark: SparkSession, options: argparse.Namespace) -> dict:
    """load two Parquet tables of raw export rows, remembering which export brought each row"""
    store = Store(spark, options.store)
    raw = {feed: spark.read.parquet(getattr(options, feed.table)) for feed in FEEDS}
    appended = {
        feed.table: load_with_lineage(store, feed, rows) for feed, rows in raw.items()
    }
    catch_up_derived(store, read_lookup(spark, options.lookup))
    return appended


def _recall(spark: SparkSession, options: argparse.Namespace) -> dict:
    """save the report as it stood after a delivered export"""
    lookup = read_lookup(spark, options.lookup)
    return _save_result(
        build_report_as_of(
            _open_read_only_store(spark, options), lookup, options.export_id
        ),
        options.output,
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> dict:
    """take delivered exports back out of the store"""
    listed = [(options.kind, export_id) for export_id in options.export_ids]
    exports = spark.createDataFrame(listed, "kind string, export_id bigint")
    outcomes = withdraw(
        Store(spark, options.store), exports, read_lookup(spark, options.lookup)
    )
    return dict(outcomes.groupBy("outcome").count().collect())


def _backfill(spark: SparkSession, options: argparse.Namespace) -> dict:
    """load the workbooks that a table of files holds in further folders or under further keywords"""
    search = Search(
        options.folders,
        {feed: getattr(options, f"{feed.kind}_keywords") for feed in FEEDS},
    )
    file_store = spark.read.parquet(options.files)
    lookup = read_lookup(spark, options.lookup)
    files = backfill(Store(spark, options.store), file_store, lookup, search)
    return {"rows_appended": dict(files.groupBy("kind").sum("rows_appended").collect())}


def _restate(spark: SparkSession, options: argparse.Namespace) -> dict:
    """move the stored rows to the calendar of --fiscal-year-start"""
    return {
        "restated": restate_fiscal_years(
            Store(spark, options.store), current_fiscal_start()
        )
    }


def _erase(spark: SparkSession, options: argparse.Namespace) -> dict:
    """erase the people whose last work day lies before a date, and list the table versions left to expire"""
    return asdict(erase_inactive_staff(Store(spark, options.store), options.before))


def _name(spark: SparkSession, options: argparse.Namespace) -> dict:
    """rebuild the derived tables from a named lookup, and name all five tables in Spark's catalog"""
    return {
        "tables": publish_to_catalog(
            Store(spark, options.store), options.database, options.lookup
        )
    }


def _verify(spark: SparkSession, options: argparse.Namespace) -> dict:
    """count the days on which the merged tables or the report differ from a full run"""
    days = outdated_days(
        _open_read_only_store(spark, options), read_lookup(spark, options.lookup)
    )
    return {"outdated_days": dict(days.groupBy("table_name").count().collect())}


def _publish(spark: SparkSession, options: argparse.Namespace) -> dict:
    """publish the report as JSON lines, one folder per fiscal week"""
    publish_extracts(
        _require_table(_open_read_only_store(spark, options).report).read(),
        options.output,
    )
    return {"published": options.output}


def _export(spark: SparkSession, options: argparse.Namespace) -> dict:
    """copy the report as Parquet, with its columns named like the exports' headers"""
    return _save_result(
        rename_to_headers(
            _require_table(_open_read_only_store(spark, options).report).read()
        ),
        options.output,
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> dict:
    """run one analysis on the store's histories, and save its result as Parquet"""
    store = _open_read_only_store(spark, options)
    analysis = pkgutil.resolve_name(f"shiftledger.analytics.{options.name}")
    tables = {"manager_paths": read_lookup(spark, options.lookup)}
    for feed in FEEDS:
        rows = select_source_columns(_require_table(store.history(feed)))
        tables[feed.table] = (
            since(rows, feed.day, options.since) if options.since else rows
        )
    wanted = inspect.signature(analysis).parameters
    return _save_result(
        analysis(**{name: rows for name, rows in tables.items() if name in wanted}),
        options.output,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> dict:
    """run one query on a folder of input tables, and save its result as Parquet"""
    return _save_result(
        pkgutil.resolve_name(f"shiftledger.{options.name}")(spark, options.data),
        options.output,
    )


def _open_read_only_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(spark, options.store, read_only=True)


def _save_result(rows: DataFrame, location: str) -> dict:
    result = Table(rows.sparkSession, location)
    result.replace(rows)
    return {"rows": result.count()}


def _require_table(table: Table) -> Table:
    if not table.exists():
        raise FileNotFoundError(f"There is no table at {table.location}.")
    return table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *locations: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in locations:
            subparser.add_argument(f"--{name}", required=True, metavar="LOCATION")
        subparser.add_argument(
            "--fiscal-year-start",
            metavar="MM-DD",
            help="the same for every job on a store",
        )
        return subparser

    run = add(_run, "landing", "store", "lookup")
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=CUTOFF,
        help="the earliest work day to load",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on a refused file or a malformed date",
    )
    run.add_argument(
        "--first-only",
        action="store_true",
        help="take only the first file of each kind",
    )
    run.add_argument(
        "--new-files-only",
        action="store_true",
        help="skip files that such a run has read before",
    )
    run.add_argument(
        "--extra-columns",
        action="store_true",
        help="carry further columns into the histories",
    )
    run.add_argument(
        "--incremental",
        action="store_true",
        help="update only the days that the load touched",
    )
    run.add_argument(
        "--database", help="name the five tables in this database of Spark's catalog"
    )
    for feed in FEEDS:
        run.add_argument(
            f"--{feed.kind}-keyword",
            default=feed.keyword,
            help=f"what {feed.kind} file names contain",
        )
    add(_load, "audits", "clockings", "store", "lookup")
    stream = add(_stream, "audits", "clockings", "store", "lookup")
    stream.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop once caught up",
    )
    add(_import, "audits", "clockings", "store")
    add(_dedup, "store")
    add(_archive, "store").add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="the first live day"
    )
    add(_deliver, "audits", "clockings", "store", "lookup")
    add(_recall, "store", "lookup", "output").add_argument(
        "export_id", type=int, help="the last load to count"
    )
    withdrawal = add(_withdraw, "store", "lookup")
    withdrawal.add_argument("kind", choices=[feed.kind for feed in FEEDS])
    withdrawal.add_argument("export_ids", type=int, nargs="+")
    stray = add(_backfill, "files", "store", "lookup")
    stray.add_argument(
        "--folders",
        nargs="+",
        default=WIDE_SEARCH.folders,
        help="the folders to look in",
    )
    for feed, keywords in WIDE_SEARCH.keywords.items():
        stray.add_argument(
            f"--{feed.kind}-keywords",
            nargs="+",
            default=keywords,
            help="file names contain one",
        )
    add(_restate, "store")
    add(_erase, "store").add_argument(
        "--before", type=date.fromisoformat, required=True, help="the retention date"
    )
    add(_name, "store", "lookup").add_argument(
        "database", help="the database of Spark's catalog"
    )
    add(_verify, "store", "lookup")
    add(_publish, "store", "output")
    add(_export, "store", "output")
    analyse = add(_analyse, "store", "lookup", "output")
    analyse.add_argument("name", help="such as hours.payroll_weeks")
    analyse.add_argument(
        "--since", type=date.fromisoformat, help="the earliest work day to look at"
    )
    add(_query, "data", "output").add_argument(
        "name", help="such as analytics.hours.weekly_payroll_hours"
    )
    return parser
