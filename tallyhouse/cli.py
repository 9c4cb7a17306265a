"""Load, update, validate and query a sales warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalogue import get_all_queries
from tallyhouse.plans import merges
from tallyhouse.plans.deliveries import load_deliveries
from tallyhouse.plans.dictionary import publish_dictionary
from tallyhouse.plans.gold import GOLD_SOURCES
from tallyhouse.plans.increments import update_gold
from tallyhouse.plans.loads import publish_gold
from tallyhouse.plans.refresh import check_warehouse, refresh
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.suites import VERDICTS, CheckError
from tallyhouse.schemas import (
    CUSTOMERS,
    EXTRACT_LINES,
    EXTRACTS,
    PRODUCTS,
    SALES,
    SOURCE_TABLES,
)
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import FILES_BY_SYSTEM, CsvSource
from tallyhouse.streaming import ingest, jobs
from tallyhouse.streaming.arrivals import read_source_stream

# Map each kind of merge and stream to its source table and job.
_MERGES = {
    "customers": (CUSTOMERS, merges.upsert_customers),
    "products": (PRODUCTS, merges.merge_products),
    "orders": (SALES, merges.merge_orders),
}
_STREAMS = {
    "lines": (EXTRACT_LINES, ingest.ingest_lines),
    "facts": (SALES, jobs.append_facts),
    "months": (SALES, jobs.track_sales_by_month),
    "customers": (CUSTOMERS, jobs.track_latest_customers),
    "segments": (SALES, jobs.track_customer_segments),
    "orders": (SALES, jobs.track_order_totals),
}

# A subcommand handler, which may return an exit status.
Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.catalog_prefix)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _exit_status(results: DataFrame, *failure_statuses: str) -> int:
    return 0 if results.filter(F.col("status").isin(*failure_statuses)).isEmpty() else 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all layers from CSV extracts and run the quality checks. Rerun to resume an interrupted run."""
    warehouse = _create_warehouse(spark, options)
    file_names = (FILES_BY_SYSTEM if options.by_system else {}) | dict(options.file)
    source = CsvSource(spark, options.source, file_names, options.max_text_length)
    run = refresh(warehouse, source, options.as_of, options.strict)
    steps = warehouse.audit.read(run.run_id).orderBy("started_at")
    _write_or_show(
        steps.select(
            "attempt",
            "layer",
            "table_name",
            "status",
            "row_count",
            "total_sales",
            "seconds",
        ),
        options,
    )


def _load_deliveries(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load full deliveries of CSV lines into bronze, oldest first. The exit status is 1 if any delivery failed."""
    lines = spark.read.schema(SOURCE_TABLES[EXTRACT_LINES]).parquet(options.lines)
    results = load_deliveries(_create_warehouse(spark, options), lines)
    _write_or_show(results, options)
    return _exit_status(results, "failed")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet delta of raw rows into the silver layer."""
    table, merge = _MERGES[options.kind]
    merge(
        _create_warehouse(spark, options),
        spark.read.schema(EXTRACTS[table]).parquet(options.delta),
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream Parquet files from the landing folder into the tables in <root>/streams/<kind>."""
    warehouse, (table, start_stream) = (
        _create_warehouse(spark, options),
        _STREAMS[options.kind],
    )
    if start_stream is jobs.append_facts:
        star = warehouse.star()
        start_stream = partial(
            start_stream, products=star.dim_products, customers=star.dim_customers
        )
    source_stream = read_source_stream(spark, options.landing, table)
    start_stream(
        source_stream,
        layer=warehouse.stream_area(options.kind),
        interval=options.interval,
    ).awaitTermination()


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the whole gold layer from silver, regenerating surrogate keys."""
    publish_gold(_create_warehouse(spark, options), options.as_of)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update the gold layer after merges, preserving all surrogate keys."""
    update_gold(_create_warehouse(spark, options))


def _describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish gold.data_dictionary, with the type, description and completeness of every gold column."""
    _write_or_show(
        publish_dictionary(_create_warehouse(spark, options)).orderBy(
            "table_name", "column_position"
        ),
        options,
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the quality checks. The exit status is 1 if any check fails or cannot run."""
    warehouse = _create_warehouse(spark, options)
    try:
        check_results = check_warehouse(warehouse, options.as_of)
    except CheckError:
        check_results = warehouse.checks.read(VERDICTS)
    _write_or_show(check_results, options)
    return _exit_status(check_results, "fail", "error")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL against the bronze, silver and gold databases."""
    warehouse = _create_warehouse(spark, options)
    for layer in warehouse.layers:
        layer.register_views()
    warehouse.warn_if_stale(
        table for table in GOLD_SOURCES if table in options.statement.lower()
    )
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a warehouse, or on a folder of raw Parquet tables."""
    query = get_all_queries()[options.name]
    query_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, options.root, **query_kwargs), options)


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of superseded and failed loads, except those gold was built from. Nothing is deleted."""
    warehouse = _create_warehouse(spark, options)
    stream_layers = [warehouse.stream_area(kind) for kind in _STREAMS]
    for layer in (*warehouse.layers, warehouse.checks, *stream_layers):
        gold_dependencies = (
            [warehouse.silver_behind(warehouse.gold.current())]
            if layer is warehouse.silver
            else []
        )
        for folder in layer.unused_folders(*gold_dependencies):
            print(folder)


def _parse_table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in EXTRACTS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(EXTRACTS)}"
        )
    return table, path


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("root", help="the warehouse's folder")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit supplies it"
        )
        subparser.add_argument(
            "--catalog-prefix",
            default="",
            help="text to put before the three database names",
        )
        if command in (_refresh, _publish, _check, _query):
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        if command in (_refresh, _load_deliveries, _describe, _check, _sql, _query):
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                metavar="ROWS",
                help="or print this many rows of it",
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "source", help="a folder with <table>.csv for each of the six extracts"
    )
    refresh_parser.add_argument(
        "--file",
        type=_parse_table_and_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="another file name",
    )
    refresh_parser.add_argument(
        "--by-system",
        action="store_true",
        help="the files lie in source_crm/ and source_erp/",
    )
    refresh_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a cost or date that cannot be converted",
    )
    refresh_parser.add_argument(
        "--max-text-length", type=int, metavar="N", help="fail on text longer than this"
    )

    add_command("deliver", _load_deliveries).add_argument(
        "lines", help="Parquet with one row per line of the delivered files"
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("kind", choices=_MERGES)
    merge_parser.add_argument(
        "delta", help="a Parquet file or folder with the columns of the extract"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("kind", choices=_STREAMS)
    stream_parser.add_argument("landing", help="the folder in which raw rows arrive")
    stream_parser.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )

    add_command("publish", _publish)
    add_command("update", _update)
    add_command("describe", _describe)
    add_command("check", _check)
    add_command("unused", _list_unused_folders)
    add_command("sql", _sql).add_argument("statement")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in get_all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return options.command(build_session(options.master), options) or 0
