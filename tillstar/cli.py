"""The command line: one sub-command for each job."""

import argparse
import configparser
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import InputError, TillstarError
from tillstar.operators import profiling
from tillstar.operators.keys import RELOAD_STRETCH
from tillstar.operators.selections import ALL, DEFAULT_END_DATE, Selection
from tillstar.operators.statements import run_select, statement_errors
from tillstar.plans import (
    cleaning,
    file_profile,
    loading,
    maintenance,
    mining,
    publishing,
)
from tillstar.plans.address_history import merge_address_history
from tillstar.plans.database import write_star
from tillstar.plans.refresh import Site, output_summary, refresh_all
from tillstar.queries import catalogue
from tillstar.schemas import FACT_SALES, LOCATION_COLUMNS, STAGED_LINES
from tillstar.session import build_session
from tillstar.sources.database import Database
from tillstar.sources.store import TableStore
from tillstar.sources.us_states import create_us_state_points
from tillstar.sources.warehouse import Warehouse, open_star
from tillstar.star import Star
from tillstar.streaming import totals
from tillstar.streaming.exports import ExportCleaner
from tillstar.streaming.loading import FirstSeenCustomers, WarehouseLoader

# Help texts of the arguments that several commands share.
_STAR_HELP = "a published warehouse, a folder of <table>.parquet, or a jdbc: address"
_EXPORT_HELP = "CSV with a header, or a path that ends in .parquet"
_OUTPUT_HELP = "the location to publish to"

_PROFILE_SECTIONS = {
    "first-rows": lambda raw: profiling.preview(raw, ["row_id"]),
    "numbers": profiling.describe_export,
    "incomplete-rows": profiling.rows_with_missing,
    "columns": profiling.profile,
}

# Each streaming job, made from its store and a function that opens the stored star.
_STREAM_JOBS = {
    "exports": lambda store, star: ExportCleaner(store),
    "load": lambda store, star: WarehouseLoader(Warehouse(store.spark, store.location)),
    "first-addresses": lambda store, star: FirstSeenCustomers(store),
    "daily-sales": lambda store, star: totals.DailySales(store),
    "city-leaders": lambda store, star: totals.TopProductPerCity(store),
    "intake": lambda store, star: totals.IngestionMonitor(store),
    "region-figures": lambda store, star: totals.RegionKpis(store, star().customers),
    "customer-totals": lambda store, star: totals.CustomerTotals(store, star().facts),
    "trend": lambda store, star: totals.TrendForecast(store, star()),
}


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a raw export's first rows, numbers, incomplete rows, and columns with their gaps."""
    raw = cleaning.open_export(spark, args.export)
    *shown, last = [args.part] if args.part else _PROFILE_SECTIONS
    for name in shown:
        _PROFILE_SECTIONS[name](raw).show(args.rows, truncate=40)
    return _PROFILE_SECTIONS[last](raw)


def profile_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the whole profile of export files, with the file and line of each record."""
    published = file_profile.profile_files(args.exports, TableStore(spark, args.output))
    return file_profile.profile_summary(published)


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a raw export into a CSV folder."""
    return cleaning.clean_export(spark, args.export, args.output, args.quarantine).lines


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a Parquet feed, or with --batch-id a cleaned CSV, into a warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.start_from:
        warehouse.start_from(args.start_from)
    if args.batch_id is not None:
        return loading.load_cleaned_csv(warehouse, args.lines, args.batch_id).batches()
    feed = spark.read.schema(STAGED_LINES).parquet(args.lines)
    return loading.load_batches(warehouse, feed).batches()


def append_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the Parquet fact rows that keep all keys sound, and show the refused ones."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.append_valid_facts(
        warehouse, spark.read.schema(FACT_SALES).parquet(args.facts)
    )
    return warehouse.read("refused_facts")


def compact_time(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge repeated date pairs in the time dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.compact_time_dimension(warehouse)
    return warehouse.star().times


def undo_reloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove the facts of exports that were loaded again, and show them."""
    facts = maintenance.undo_reloads(Warehouse(spark, args.warehouse), args.min_stretch)
    return facts.filter("removed")


def addresses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take a Parquet feed into the history of the customers' addresses."""
    feed = spark.read.schema(STAGED_LINES).parquet(args.lines)
    return merge_address_history(
        TableStore(spark, args.output), _star(spark, args).customers, feed
    )


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the order lines of a selection, or of each one in a table."""
    chosen = (
        spark.read.parquet(args.selections)
        if args.selections
        else _build_selection(args)
    )
    return publishing.publish_extracts(
        _star(spark, args), chosen, TableStore(spark, args.output)
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute one report page for a selection."""
    selection = _build_selection(args)
    points = _points(spark, args)
    if args.from_view:
        lines = selection.apply(TableStore(spark, args.warehouse).read("wide_view"))
        return publishing.report_page(args.page, lines, points, args.match)
    star = selection.restrict(_star(spark, args))
    return publishing.star_page(args.page, star, points, args.match)


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Precompute a table that spares reports the joins."""
    star = _star(spark, args)
    store = TableStore(spark, args.output)
    if args.table == "wide_view":
        return publishing.publish_wide_view(star, _points(spark, args), store)
    if args.table == "kpi_cube":
        return publishing.publish_cube(star, store, _build_selection(args))
    return publishing.publish_summaries(star, store)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ask one of the ready-made questions."""
    return catalogue()[args.name](spark, args.folder)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SELECT over fact_sales, dim_product, dim_customer and dim_time."""
    return run_select(_star(spark, args), args.statement)


def mine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish customer segments with the monthly forecasts or the daily trend."""
    run = (
        mining.run_monthly_mining if args.kind == "monthly" else mining.run_daily_mining
    )
    return publishing.table_sizes(run(spark, _star(spark, args), args.output))


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and load an export, then republish all pages, segments and forecasts."""
    site = Site(spark, args.site)
    if args.start_from:
        site.warehouse.start_from(args.start_from)
    return output_summary(
        refresh_all(site, args.export, _points(spark, args), _build_selection(args))
    )


def to_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert the warehouse into a relational database, all or nothing."""
    return write_star(
        open_star(spark, args.warehouse), _build_database(spark, args.url, args)
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep tables current from the files that arrive in an inbox folder."""
    job = _STREAM_JOBS[args.job](
        TableStore(spark, args.output), lambda: _star(spark, args)
    )
    if args.every:
        job.start(
            args.inbox, args.max_files, processingTime=args.every
        ).awaitTermination()
    else:
        job.catch_up(args.inbox, args.max_files)
    return job.result()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite a published table that many small loads have scattered over small files."""
    draft = TableStore(spark, args.location).begin()
    draft.compact(args.table)
    return draft.publish().read(args.table)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table that one of the jobs has published."""
    return TableStore(spark, args.location).snapshot(args.version).read(args.table)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="Retail sales analytics on Spark"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: Callable, **arguments
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        sub.set_defaults(run=run)
        for name, about in arguments.items():
            sub.add_argument(
                name, **{"help" if isinstance(about, str) else "choices": about}
            )
        sub.add_argument(
            "--rows", type=int, default=40, help="rows of the result to print"
        )
        sub.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        for add_options in options:
            add_options(sub)
        return sub

    sub = command(profile, export=_EXPORT_HELP)
    sub.add_argument("--part", choices=_PROFILE_SECTIONS, help="only this table")
    command(
        profile_files, exports="a CSV file or a folder of them", output=_OUTPUT_HELP
    )
    sub = command(clean, export=_EXPORT_HELP, output="the CSV folder to replace")
    sub.add_argument(
        "--quarantine", metavar="LOCATION", help="publish the dropped lines here"
    )
    sub = command(
        load, _start_option, lines="the lines to load", warehouse="its location"
    )
    sub.add_argument(
        "--batch-id", type=int, help="the batch that a cleaned CSV is loaded as"
    )
    command(
        append_facts,
        facts="Parquet rows shaped like fact_sales",
        warehouse="its location",
    )
    command(compact_time, warehouse="its location")
    sub = command(undo_reloads, warehouse="its location")
    sub.add_argument(
        "--min-stretch", type=int, default=RELOAD_STRETCH, help="repeats in a reload"
    )
    command(
        addresses,
        _jdbc_option,
        lines="a Parquet feed",
        warehouse=_STAR_HELP,
        output=_OUTPUT_HELP,
    )
    sub = command(
        extract, _page_options, _jdbc_option, warehouse=_STAR_HELP, output=_OUTPUT_HELP
    )
    sub.add_argument(
        "--selections", metavar="TABLE", help="saved selections, as Parquet"
    )
    sub = command(
        report, _page_options, _jdbc_option, page=publishing.PAGES, warehouse=_STAR_HELP
    )
    sub.add_argument("--match", choices=("prefix", "name"), default="prefix")
    sub.add_argument(
        "--from-view", action="store_true", help="read a published wide_view instead"
    )
    tables = ("wide_view", "kpi_cube", "place_day_summaries")
    command(
        publish,
        _page_options,
        _jdbc_option,
        table=tables,
        warehouse=_STAR_HELP,
        output=_OUTPUT_HELP,
    )
    sub = command(query)
    sub.add_argument(
        "name", choices=catalogue(), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument(
        "folder", help="a folder of <table>.parquet, or a published warehouse"
    )
    command(sql, _jdbc_option, warehouse=_STAR_HELP, statement="one SELECT statement")
    command(
        mine,
        _jdbc_option,
        kind=("monthly", "daily"),
        warehouse=_STAR_HELP,
        output=_OUTPUT_HELP,
    )
    command(
        refresh,
        _page_options,
        _start_option,
        export=_EXPORT_HELP,
        site="where all is kept",
    )
    command(to_database, _jdbc_option, warehouse="its location", url="a jdbc: address")
    sub = command(
        stream, _jdbc_option, job=_STREAM_JOBS, inbox="folder", output=_OUTPUT_HELP
    )
    sub.add_argument(
        "--warehouse", help=f"for jobs that build on stored rows: {_STAR_HELP}"
    )
    sub.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    sub.add_argument("--max-files", type=int, help="files per micro-batch")
    command(compact, location="where the job published", table="the table's name")
    sub = command(show, location="where the job published", table="the table's name")
    sub.add_argument(
        "--version", type=int, help="an earlier version instead of the latest"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Returns 0, or 1 if the job refused its input or failed a check."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(), args)
        with statement_errors(args.statement) if args.run is sql else nullcontext():
            if args.save:
                result.write.parquet(args.save)
            else:
                result.show(args.rows, truncate=40)
    except (TillstarError, AnalysisException) as error:
        print(f"tillstar: {error}", file=sys.stderr)
        return 1
    return 0


def _page_options(sub: argparse.ArgumentParser) -> None:
    for name in LOCATION_COLUMNS:
        sub.add_argument(f"--{name}", default=ALL)
    sub.add_argument("--start-date", type=date.fromisoformat)
    sub.add_argument("--end-date", type=date.fromisoformat, default=DEFAULT_END_DATE)
    sub.add_argument(
        "--points", help="Parquet state points; by default those of the US states"
    )


def _start_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--start-from", metavar="FOLDER", help="tables that a new warehouse starts on"
    )


def _jdbc_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--jdbc-options", metavar="FILE", help="name=value lines, as for the password"
    )


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.region, args.state, args.city, args.start_date, args.end_date)


def _points(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.points)
        if args.points
        else create_us_state_points(spark)
    )


def _star(spark: SparkSession, args: Namespace) -> Star:
    if not args.warehouse:
        raise InputError("This job needs --warehouse")
    if args.warehouse.startswith("jdbc:"):
        return _build_database(spark, args.warehouse, args).star()
    return open_star(spark, args.warehouse)


def _build_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    # Credentials come from a file, so that they show up in no process list or shell history.
    options = configparser.ConfigParser(interpolation=None)
    options.optionxform = str
    lines = Path(args.jdbc_options).read_text() if args.jdbc_options else ""
    options.read_string(f"[jdbc]\n{lines}")
    return Database(spark, url, dict(options["jdbc"]))
