"""The command line: one sub-command for each job.

The exit code is 0 if the job ran, and 1 if it or a part of it could not, or if a load accepted no
record. Faults that validation finds in the data leave it at 0, unless `--strict` is given.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aislewise.analytics.facts import product_facts
from aislewise.models.convergence import ConvergenceError
from aislewise.models.predictors import PREDICTORS
from aislewise.operators.extract import DEFAULT_HOST
from aislewise.plans import (
    analyse,
    etl,
    fit,
    ingest,
    load,
    refresh,
    setup,
    upkeep,
    validate,
)
from aislewise.plans.archive import archive_snapshots
from aislewise.plans.relisting import merge_relisted
from aislewise.queries.index import QUERIES
from aislewise.schemas import LISTING_LINES, LISTING_PAGES, RAW_LISTINGS, SchemaError
from aislewise.session import build_session
from aislewise.sources.catalog import Catalog, read_catalog_table
from aislewise.sources.database import read_database, write_database
from aislewise.sources.readers import FORMATS, READ_ERRORS, read_files, stream_files
from aislewise.sources.store import Draft, Run, open_latest_version, publish_table
from aislewise.streaming import ingest as stream_ingest
from aislewise.streaming import monitors
from aislewise.streaming.runner import start_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

# Streaming job name -> (input schema, micro-batch handler, whether it needs catalog lookups).
_STREAMS = {
    "extract": (LISTING_PAGES, stream_ingest.extract_records, False),
    "clean": (RAW_LISTINGS, stream_ingest.route_listings, False),
    "load": (RAW_LISTINGS, stream_ingest.load_catalog, False),
    "quality": (RAW_LISTINGS, monitors.update_hourly_quality, False),
    "price-drops": (RAW_LISTINGS, monitors.update_price_drops, True),
    "categories": (RAW_LISTINGS, monitors.update_category_metrics, True),
}

# `argparse` options for every argument, shared across sub-commands.
_ARGUMENTS = {
    "source": {"help": "file or folder to read"},
    "catalog": {"help": "location of the working catalog"},
    "output": {"help": "location at which to publish"},
    "model": {"help": "location of the model"},
    "url": {"help": "JDBC address of the database"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "ISO date of the first day to keep whole",
    },
    "job": {"choices": _STREAMS},
    "field": {"choices": PREDICTORS, "help": "what to predict"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "statement": {
        "help": "may name categories, companies, products and product_metrics"
    },
    "--format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "format of the source",
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections for each table",
    },
    "--host": {"default": DEFAULT_HOST, "help": "put in front of relative links"},
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC by default; else now",
    },
    "--run": {"type": Run, "help": "name of this load; a finished one is not repeated"},
    "--strict": {"action": "store_true", "help": "exit with 1 if the status is FAIL"},
    "--latest-only": {
        "action": "store_true",
        "help": "count each product's newest snapshot only",
    },
    "--against": {"help": "catalog in which to look up products or categories"},
    "--every": {"help": "keep running at an interval such as '5 minutes'"},
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--buckets": {
        "type": int,
        "default": 16,
        "help": "parts by product id of a new location",
    },
    "--scatter": {
        "action": "store_true",
        "help": "also draw the sample for the scatter chart",
    },
    "--write-to": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
    "--publish-at": {
        "help": "location at which the result replaces the table of the query's name"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(args.master), args) or 0
    except (*READ_ERRORS, ConvergenceError, OSError, ValueError) as error:
        log.error("%s", error)
        return 1


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a sub-command; its docstring becomes the help text."""

    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arguments
        return command

    return register


@_register_command("setup", "catalog", "--buckets")
def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the four catalog tables empty, in place of any earlier ones."""
    _show(
        setup.describe_catalog(setup.create_catalog(spark, args.catalog, args.buckets))
    )


@_register_command("import", "source", "catalog", "--format", "--buckets")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Copy the four tables of a data folder into a working catalog."""
    _copy_catalog(spark, Catalog.from_folder(spark, args.source, args.format), args)


@_register_command(
    "import-database", "url", "catalog", "--properties", "--connections", "--buckets"
)
def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the four tables of a relational database into a working catalog."""
    _copy_catalog(
        spark,
        read_database(spark, args.url, _read_jdbc_properties(args), args.connections),
        args,
    )


@_register_command("export-database", "catalog", "url", "--properties", "--connections")
def _export_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the catalog into four new tables of a relational database."""
    write_database(
        Catalog.open(spark, args.catalog),
        args.url,
        _read_jdbc_properties(args),
        args.connections,
    )


@_register_command("extract", "source", "output", "--format", "--host")
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Turn fetched list pages into raw records, without loading them."""
    pages = read_files(spark, args.source, LISTING_PAGES, args.format)
    ingest.extract_pages(pages, args.output, args.host)


@_register_command("clean", "source", "output", "--format")
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean scraped records and quarantine the bad ones, without loading them."""
    ingest.clean_batch(
        read_files(spark, args.source, RAW_LISTINGS, args.format), args.output
    )


@_register_command("clean-lines", "source", "output", "--format")
def _clean_lines(spark: SparkSession, args: Namespace) -> None:
    """Clean JSON lines and quarantine the bad ones, without loading them."""
    ingest.ingest_lines(
        read_files(spark, args.source, LISTING_LINES, args.format), args.output
    )


@_register_command(
    "etl", "source", "catalog", "--format", "--host", "--load-time", "--run"
)
def _etl(spark: SparkSession, args: Namespace) -> int:
    """Extract, clean and load fetched list pages."""
    pages = read_files(spark, args.source, LISTING_PAGES, args.format)
    result = etl.run_etl(
        pages, args.catalog, _build_load_options(args), args.host, args.run
    )
    return _report_load_result(result.load)


@_register_command("load", "source", "catalog", "--format", "--load-time", "--run")
def _load(spark: SparkSession, args: Namespace) -> int:
    """Clean a batch of scraped records and merge it into the catalog."""
    raw = read_files(spark, args.source, RAW_LISTINGS, args.format)
    return _report_load_result(
        load.load_listings(raw, args.catalog, _build_load_options(args), args.run)
    )


@_register_command(
    "load-lines", "source", "catalog", "--format", "--load-time", "--run"
)
def _load_lines(spark: SparkSession, args: Namespace) -> int:
    """Clean a delivery of JSON lines and merge it into the catalog."""
    lines = read_files(spark, args.source, LISTING_LINES, args.format)
    return _report_load_result(
        etl.load_lines(lines, args.catalog, _build_load_options(args), args.run)
    )


@_register_command("validate", "catalog", "output", "--strict")
def _validate(spark: SparkSession, args: Namespace) -> int:
    """Check the catalog and write the validation report."""
    version = open_latest_version(spark, args.catalog)
    if not version.number:
        raise SchemaError(f"{args.catalog}: no catalog has been published here")
    result = validate.run_validation(
        spark, partial(read_catalog_table, version), args.output
    )
    print(result.report)
    return int(bool(result.failed_steps) or args.strict and result.status == "FAIL")


@_register_command("analyse", "catalog", "output", "--latest-only", "--scatter")
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run every analysis, and write results, chart data and the analytics report."""
    catalog = Catalog.open(spark, args.catalog)
    print(
        analyse.run_analytics(
            catalog, args.output, args.latest_only, args.scatter
        ).report
    )


@_register_command(
    "refresh", "source", "catalog", "output", "--format", "--load-time", "--run"
)
def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Load a batch, then validate and analyse the resulting catalog."""
    raw = read_files(spark, args.source, RAW_LISTINGS, args.format)
    result = refresh.refresh(
        raw, args.catalog, args.output, _build_load_options(args), args.run
    )
    exit_code = _report_load_result(result.load)
    print(result.validation.report, result.analysis.report, sep="\n")
    return exit_code or int(bool(result.validation.failed_steps))


@_register_command(
    "stream",
    *("job", "source", "output"),
    *("--against", "--host", "--every", "--files-per-batch", "--buckets"),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Follow a folder of arriving Parquet files with one of the streaming jobs."""
    schema, handler, needs_catalog = _STREAMS[args.job]
    handler_kwargs = {"host": args.host} if schema is LISTING_PAGES else {}

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        # Reopen the catalog for each micro-batch so that a long-running stream sees later loads.
        catalog = open_latest_version(spark, args.against) if args.against else draft
        handler(
            batch,
            draft,
            **handler_kwargs,
            **({"catalog": catalog} if needs_catalog else {}),
        )

    source = stream_files(spark, args.source, schema, args.files_per_batch)
    if not (latest_version := open_latest_version(spark, args.output)).number:
        latest_version.blank_draft(args.buckets).publish()
    start_stream(
        source, process_batch, args.output, args.job, args.every
    ).awaitTermination()


@_register_command("train", "field", "catalog", "model")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model that fills in a product field, and show how it does on held-out products."""
    model_version = fit.train_predictor(
        PREDICTORS[args.field], _load_examples(spark, args), args.model
    )
    _show(model_version.read("evaluation"))


@_register_command("predict", "field", "catalog", "model", "--write-to")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Predict a field of every product with a model that was trained before."""
    predictions = fit.apply_predictor(
        PREDICTORS[args.field], _load_examples(spark, args), args.model
    )
    _write_or_show(predictions, args.write_to)


@_register_command("cluster", "catalog", "output")
def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Group the companies by rating, reviews and price, and show the centres of the groups."""
    catalog = Catalog.open(spark, args.catalog)
    facts = product_facts(catalog.products, catalog.product_metrics)
    _show(fit.publish_clusters(catalog.companies, facts, args.output).read("centres"))


@_register_command("purge", "catalog")
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete stand-in products, companies and categories."""
    _show(upkeep.purge_placeholders(spark, args.catalog))


@_register_command("repair", "catalog")
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Remove repeated product ids, orphaned snapshots and references that point nowhere."""
    _show(upkeep.repair_catalog(spark, args.catalog))


@_register_command("archive", "catalog", "cutoff")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Replace the snapshots before a date with weekly summaries, except each product's newest."""
    archive_snapshots(spark, args.catalog, args.cutoff)


@_register_command("merge-relisted", "source", "catalog", "--format")
def _merge_relisted(spark: SparkSession, args: Namespace) -> None:
    """Fold the products that scraped records show to be relisted into one entry each."""
    raw = read_files(spark, args.source, RAW_LISTINGS, args.format)
    _show(merge_relisted(raw, args.catalog).read("retired_ids"))


@_register_command("query", "name", "source", "--write-to", "--publish-at")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a working catalog or the tables of a data folder."""
    result = QUERIES[args.name](spark, args.source)
    if args.publish_at:
        result = publish_table(result, args.publish_at, args.name)
    _write_or_show(result, args.write_to)


@_register_command("sql", "catalog", "statement", "--write-to")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the four tables of the catalog."""
    Catalog.open(spark, args.catalog).create_views()
    _write_or_show(spark.sql(args.statement), args.write_to)


def _copy_catalog(spark: SparkSession, source: Catalog, args: Namespace) -> None:
    imported = setup.import_tables(spark, source.tables(), args.catalog, args.buckets)
    _show(
        setup.summarise_catalog_partitions(Catalog.from_version(imported)).sort(
            "table_name", "slice_name"
        )
    )


def _report_load_result(result: load.LoadResult) -> int:
    _show(result.summary())
    print(f"Outcome: {result.outcome}")
    return int(result.outcome == "aborted")


def _read_jdbc_properties(args: Namespace) -> dict[str, str]:
    return (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )


def _build_load_options(args: Namespace) -> load.LoadOptions:
    load_time = args.load_time or datetime.now(UTC)
    return load.LoadOptions(
        load_time if load_time.tzinfo else load_time.replace(tzinfo=UTC)
    )


def _load_examples(spark: SparkSession, args: Namespace) -> DataFrame:
    return PREDICTORS[args.field].examples(
        Catalog.open(spark, args.catalog).tables().get
    )


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislewise", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
