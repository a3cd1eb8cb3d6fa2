"""Command-line interface with one subcommand per job, for schedulers to invoke through `spark-submit`."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from assaylake import schemas
from assaylake.functions.paths import FILE_TYPES
from assaylake.operators.audit import ALERT_THRESHOLD
from assaylake.operators.lineage import LOAD_DATE_MODES
from assaylake.plans import (
    bronze,
    chain,
    gold,
    ingestion,
    maintenance,
    quality,
    rollback,
    silver,
)
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run
from assaylake.queries.directory import all_queries
from assaylake.session import build_session
from assaylake.sources.compaction import TARGET_FILE_BYTES
from assaylake.sources.inferring import read_csv, read_json_auto
from assaylake.sources.raw_files import watch_files
from assaylake.sources.tables import read_layer, stream_layer
from assaylake.streaming.ingestion import (
    stream_ledger,
    stream_requests,
    stream_through_lake,
    stream_to_bronze,
)
from assaylake.streaming.layers import (
    stream_category_mart,
    stream_latest_products,
    stream_to_silver,
)
from assaylake.streaming.monitoring import (
    stream_hourly_quality,
    stream_request_outcomes,
)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

# Maps each target table to its streaming job and source schemas.
_STREAMS = {
    "ingest_requests": (stream_requests, schemas.ARRIVAL_EVENTS),
    "execution_deliveries": (stream_ledger, schemas.QUEUE_BATCHES),
    "curated_orders": (stream_to_silver, schemas.BRONZE_ORDERS),
    "latest_products": (stream_latest_products, schemas.BRONZE_PRODUCTS),
    "category_sales": (stream_category_mart, schemas.CURATED_ORDERS),
    "quality_windows": (stream_hourly_quality, schemas.BRONZE_ORDERS),
    "request_outcomes": (
        stream_request_outcomes,
        schemas.REPORT_REQUESTS,
        schemas.RESPONSE_TIMES,
    ),
}


def _build_lake(spark: SparkSession, options: Options) -> Lake:
    kwargs = {
        name: getattr(options, name)
        for name in ("bronze", "silver", "gold", "database")
    }
    return Lake(
        spark,
        options.lake,
        locations=dict(options.location),
        existing=dict(options.existing),
        **kwargs,
    )


def _build_run(options: Options) -> Run:
    return (
        Run(options.run_id, options.run_date)
        if options.run_date
        else Run(options.run_id)
    )


def _inspect(spark: SparkSession, options: Options) -> None:
    """Preview the schema and first records of a source before loading it."""
    source_df = (read_csv if options.file_type == "csv" else read_json_auto)(
        spark, options.source
    )
    source_df.printSchema()
    source_df.show(truncate=False)


def _land(spark: SparkSession, options: Options) -> None:
    """Load raw files for one entity into Bronze."""
    target = _build_lake(spark, options).bronze_tables[options.entity]
    if options.keep_extra_fields:
        target = target.with_columns(schemas.EXTRA_FIELDS)
    load_date_args = options.load_date_mode, options.load_date
    bronze.load_bronze(
        options.source,
        options.file_type,
        options.entity,
        target,
        _build_run(options),
        *load_date_args,
    )


def _ingest(spark: SparkSession, options: Options) -> None:
    """Load files from arrival events or queued requests into Bronze, once per execution."""
    lake = _build_lake(spark, options)
    if options.events:
        ingestion.register_notified_executions(
            lake, read_layer(spark, options.events, schemas.ARRIVAL_EVENTS)
        )
    if options.queue:
        ingestion.register_queued_executions(
            lake, read_layer(spark, options.queue, schemas.QUEUE_BATCHES)
        )
    ingestion.load_pending_executions(lake, options.buckets)


def _curate(spark: SparkSession, options: Options) -> None:
    """Fully rebuild Silver from Bronze, including quarantine tables, auditing and alerting."""
    silver.rebuild_silver(
        _build_lake(spark, options), _build_run(options), threshold=options.threshold
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the marts, fact table and dimension tables from the full Silver layer."""
    gold.publish_gold(_build_lake(spark, options), _build_run(options))


def _register(spark: SparkSession, options: Options) -> None:
    """Register all tables of an existing lake in a catalog database. Subsequent jobs keep them in sync."""
    _build_lake(spark, options).register_all()


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Fully rebuild Silver and Gold from Bronze, and fail if their control totals do not reconcile."""
    lake = _build_lake(spark, options)
    chain.rebuild_from_bronze(lake, _build_run(options))
    if mismatches := maintenance.reconcile_layers(lake):
        raise SystemExit("\n".join(mismatches))


def _all_layers(spark: SparkSession, options: Options) -> None:
    """Load all pending files from arrival events, then rebuild Silver and Gold."""
    events_df = read_layer(spark, options.events, schemas.ARRIVAL_EVENTS)
    chain.run_all_layers(
        _build_lake(spark, options), events_df, options.buckets, _build_run(options)
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Incrementally load new order files through all layers, recomputing only the affected dates."""
    chain.carry_new_orders(
        _build_lake(spark, options), options.source, _build_run(options)
    )


def _watch(spark: SparkSession, options: Options) -> None:
    """Stream new files from a landing directory through the lake, processing each file once."""
    job = stream_to_bronze if options.bronze_only else stream_through_lake
    files_df = watch_files(spark, options.landing)
    job(
        _build_lake(spark, options),
        files_df,
        options.load_date_mode,
        options.load_date,
        options.every,
    ).awaitTermination()


def _stream(spark: SparkSession, options: Options) -> None:
    """Update one lake table by streaming Parquet files from its source directories."""
    job, *source_schemas = _STREAMS[options.table]
    if len(options.source) != len(source_schemas):
        raise SystemExit(
            f"{options.table} needs {len(source_schemas)} source folder(s)"
        )
    streams = (
        stream_layer(spark, path, schema)
        for path, schema in zip(options.source, source_schemas)
    )
    job(_build_lake(spark, options), *streams, every=options.every).awaitTermination()


def _report(spark: SparkSession, options: Options) -> None:
    """Use an LLM to generate a data quality report for each audited run that does not have one."""
    quality.report_new_runs(
        _build_lake(spark, options), pkgutil.resolve_name(options.client)
    )


def _repair(spark: SparkSession, options: Options) -> None:
    """Repair existing Silver data, then refresh the affected dates in Gold."""
    lake = _build_lake(spark, options)
    run = _build_run(options)
    if "repeats" in options.faults:
        maintenance.remove_duplicate_orders(lake)
    if "unknown-products" in options.faults:
        maintenance.backfill_unknown_products(lake, run)
    if "misdated" in options.faults:
        maintenance.replay_quarantine(lake)
    maintenance.refresh_stale_dates(lake, run)


def _rollback(spark: SparkSession, options: Options) -> None:
    """Roll back orders from bad ingest runs in every layer, and restore records rejected as their duplicates."""
    run_ids_df = spark.createDataFrame(
        [(run_id,) for run_id in options.ingest_runs], schemas.to_ddl(schemas.RUN_ID)
    )
    rollback.withdraw_runs(_build_lake(spark, options), run_ids_df, _build_run(options))


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files created by frequent loads in Bronze and Silver."""
    maintenance.compact_layers(_build_lake(spark, options), options.target_bytes)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a report or job over a directory of Parquet tables."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_lake_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--lake", required=True, metavar="ROOT", help="the folder of the lake"
    )
    for layer in ("bronze", "silver", "gold"):
        parser.add_argument(
            f"--{layer}",
            metavar="FOLDER",
            help=f"where this layer lies, if not in ROOT/{layer}",
        )
    parser.add_argument(
        "--existing",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="Parquet to start from",
    )
    parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FOLDER"),
        help="where one table lies",
    )
    parser.add_argument(
        "--database",
        help="show the tables in this catalog database; the lake remembers it",
    )
    return parser


def _build_run_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--run-id",
        required=True,
        help="give the same id again to resume or repeat a run",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the business day; today in UTC if omitted",
    )
    return parser


def _build_bucket_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--buckets",
        default="s3://",
        metavar="FOLDER",
        help="holds a folder per bucket, if not on S3",
    )
    return parser


def _build_trigger_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, as in "1 minute"; else stop when caught up',
    )
    return parser


def _build_load_date_parser(default_mode: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--load-date-mode", choices=LOAD_DATE_MODES, default=default_mode
    )
    parser.add_argument(
        "--load-date", type=date.fromisoformat, help="the date for the STATIC mode"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `command` to a handler that takes the session and options."""
    parser = argparse.ArgumentParser(
        prog="assaylake", description="Run a job of the order and product lake."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    lake_parser = _build_lake_parser()
    run_parser = _build_run_parser()
    trigger_parser = _build_trigger_parser()

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    inspect_cmd = add_command("inspect", _inspect)
    inspect_cmd.add_argument(
        "--source", required=True, help="a file, folder or wildcard"
    )
    inspect_cmd.add_argument(
        "--file-type", type=str.lower, choices=FILE_TYPES, required=True
    )

    bronze_cmd = add_command(
        "bronze", _land, lake_parser, run_parser, _build_load_date_parser("FROM_PATH")
    )
    bronze_cmd.add_argument(
        "--source", required=True, help="a file, folder or wildcard"
    )
    bronze_cmd.add_argument(
        "--entity", required=True, choices=list(schemas.ENTITY_FIELDS)
    )
    bronze_cmd.add_argument(
        "--file-type",
        type=str.lower,
        choices=[*FILE_TYPES, bronze.AUTO_DETECT_FILE_TYPE],
        default=bronze.AUTO_DETECT_FILE_TYPE,
    )
    bronze_cmd.add_argument(
        "--keep-extra-fields",
        action="store_true",
        help="keep undeclared fields as a JSON column",
    )

    ingest_cmd = add_command("ingest", _ingest, lake_parser, _build_bucket_parser())
    ingest_cmd.add_argument("--events", help="Parquet with arrival notifications")
    ingest_cmd.add_argument("--queue", help="Parquet with batches of ingest requests")

    silver_cmd = add_command("silver", _curate, lake_parser, run_parser)
    silver_cmd.add_argument(
        "--threshold",
        type=int,
        default=ALERT_THRESHOLD,
        help="alert below this quality score",
    )

    add_command("gold", _publish, lake_parser, run_parser)
    add_command("register", _register, lake_parser)
    add_command("rebuild", _rebuild, lake_parser, run_parser)

    all_cmd = add_command(
        "all", _all_layers, lake_parser, run_parser, _build_bucket_parser()
    )
    all_cmd.add_argument(
        "--events", required=True, help="Parquet with arrival notifications"
    )

    refresh_cmd = add_command("refresh", _refresh, lake_parser, run_parser)
    refresh_cmd.add_argument(
        "--source", required=True, help="a file, folder or wildcard of orders"
    )

    watch_cmd = add_command(
        "watch",
        _watch,
        lake_parser,
        trigger_parser,
        _build_load_date_parser("CURRENT_DATE"),
    )
    watch_cmd.add_argument(
        "--landing", required=True, help="the root folder of the landing bucket"
    )
    watch_cmd.add_argument(
        "--bronze-only", action="store_true", help="leave Silver and Gold to other jobs"
    )

    stream_cmd = add_command("stream", _stream, lake_parser, trigger_parser)
    stream_cmd.add_argument("table", choices=list(_STREAMS))
    stream_cmd.add_argument(
        "--source",
        required=True,
        nargs="+",
        help="for request_outcomes: requests, then responses",
    )

    report_cmd = add_command("report", _report, lake_parser)
    report_cmd.add_argument(
        "--client",
        required=True,
        metavar="MODULE:FUNCTION",
        help="maps request to response JSON",
    )

    repair_cmd = add_command("repair", _repair, lake_parser, run_parser)
    repair_cmd.add_argument(
        "faults", nargs="+", choices=["repeats", "unknown-products", "misdated"]
    )

    rollback_cmd = add_command("rollback", _rollback, lake_parser, run_parser)
    rollback_cmd.add_argument(
        "ingest_runs",
        nargs="+",
        metavar="INGEST_RUN",
        help="a pipeline_run_id of Bronze",
    )

    compact_cmd = add_command("compact", _compact, lake_parser)
    compact_cmd.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size that files should have",
    )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=list(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query_cmd.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    query_cmd.add_argument(
        "--output",
        help="a new folder for the whole result; else its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(build_session(options.local), options)
