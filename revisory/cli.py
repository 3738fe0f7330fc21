"""Run jobs against a landing folder and a warehouse. Spark settings come from spark-submit."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revisory import tables
from revisory.datasets import HISTORIES
from revisory.functions.layout import DEFAULT_PREFIX
from revisory.plans.landing import audits
from revisory.plans.landing.acquire import UnknownTables
from revisory.plans.load.ingest import process_landing
from revisory.plans.load.run import RunReport, process_batches, rebuild_histories
from revisory.plans.marts.exports import publish_snapshot
from revisory.plans.marts.refresh import refresh_outlook, refresh_panel
from revisory.plans.monitoring.profiles import profile_values
from revisory.plans.views import publish_views
from revisory.plans.weekly import count_failures, land_downloads, run_weekly
from revisory.queries import QUERIES
from revisory.session import build_session
from revisory.sources.archives import read_inbox
from revisory.sources.data_folder import table_path
from revisory.sources.files import open_folder
from revisory.sources.warehouse import Warehouse
from revisory.streaming.loading import watch_landing
from revisory.streaming.trackers import run_all_trackers

_IMPORTABLE_TABLES = {
    table.name: table
    for table in (
        tables.BATCH_CONTROL,
        tables.SOURCE_ROWS,
        tables.BATCH_LEDGER,
        tables.QUALITY_LOG,
        tables.OUTCOME_LOG,
        *HISTORIES,
    )
}


def init(spark: SparkSession, args: Namespace) -> dict:
    """Initialize a warehouse from a data folder's catalog and any other requested tables."""
    tables_to_import = [
        tables.DATASET_CATALOG,
        *(_IMPORTABLE_TABLES[name] for name in args.adopt),
    ]
    args.warehouse.adopt(
        {table: [table_path(args.data, table)] for table in tables_to_import}
    )
    return {"adopted": [table.name for table in tables_to_import]}


def land(spark: SparkSession, args: Namespace) -> dict:
    """Land downloaded archives as batch folders. Fails if any download fails."""
    landing = open_folder(spark, args.landing)
    downloads = _read_downloads(spark, args)
    outcomes = land_downloads(
        downloads, landing, args.warehouse, args.table_id, args.prefix
    )
    return _summarize_landing(outcomes)


def load(spark: SparkSession, args: Namespace) -> dict:
    """Validate pending batches and update the history tables, optionally ingesting new ones first."""
    if args.landing is None:
        return _summarize_run(process_batches(args.warehouse, prefix=args.prefix))
    landing = open_folder(spark, args.landing)
    return _summarize_run(
        process_landing(args.warehouse, landing, args.prefix, args.decompress)
    )


def refresh(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the panel and outlook marts from the history tables."""
    changes = refresh_panel(args.warehouse)
    refresh_outlook(args.warehouse)
    return _count_by_category(changes, "change_type")


def weekly(spark: SparkSession, args: Namespace) -> dict:
    """Run land, load and refresh. If any download fails, the job fails after all steps finish."""
    downloads = _read_downloads(spark, args)
    report = run_weekly(
        downloads, args.landing, args.warehouse.root, args.table_id, args.prefix
    )
    return _summarize_landing(report.downloads) | _summarize_run(report.load)


def rebuild(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild both history tables from raw rows, applying late-arriving releases in release order."""
    target_warehouse = Warehouse(spark, args.output)
    rebuild_histories(args.warehouse, target_warehouse, args.prefix)
    return {table.name: target_warehouse.read(table).count() for table in HISTORIES}


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch the landing folder and load batches as their ready markers appear."""
    landing = open_folder(spark, args.landing)
    stream = watch_landing(
        args.warehouse, landing, True, args.prefix, args.every, args.decompress
    )
    stream.awaitTermination()


def track(spark: SparkSession, args: Namespace) -> None:
    """Update the delivery register, load progress and provisional figures."""
    run_all_trackers(args.warehouse, args.prefix)


def export(spark: SparkSession, args: Namespace) -> dict:
    """Write the dashboard's CSV snapshot. Fails if its two extracts do not reconcile."""
    root = open_folder(spark, args.output)
    reconciliation = publish_snapshot(args.warehouse.read(tables.AREA_YEAR_PANEL), root)
    return (
        reconciliation.selectExpr("count(*) areas", "count_if(NOT reconciles) faults")
        .first()
        .asDict()
    )


def audit(spark: SparkSession, args: Namespace) -> dict:
    """Verify a landing folder's files against their manifests. Fails if any file has changed."""
    index = audits.index_folder(spark, open_folder(spark, args.landing))
    verdict_counts = _count_by_category(
        audits.audit_integrity(index, args.prefix), "verdict"
    )
    return {
        "folders": _count_by_category(
            audits.take_inventory(index, args.prefix), "state"
        ),
        "artifacts": verdict_counts,
        "drifting_headers": audits.find_header_drift(index, args.prefix).count(),
        "faults": sum(verdict_counts.values()) - verdict_counts.get("INTACT", 0),
    }


def profile(spark: SparkSession, args: Namespace) -> None:
    """Show the most frequent values of raw columns."""
    top_values = profile_values(
        args.warehouse.read(tables.SOURCE_ROWS), args.columns, args.limit
    )
    _write_or_show(top_values.orderBy("table_id", "column_name", "position"), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables and views."""
    publish_views(args.warehouse)
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder without modifying the folder."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _read_downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.inbox:
        return read_inbox(spark, args.inbox)
    downloads = spark.read.parquet(args.downloads)
    *metadata_casts, content_cast = tables.SOURCE_ARCHIVES.casts
    return downloads.selectExpr(
        *metadata_casts, content_cast if "content" in downloads.columns else "path"
    )


def _summarize_landing(outcomes: DataFrame) -> dict:
    failures = count_failures(outcomes)
    downloads = _count_by_category(outcomes, "outcome")
    return {
        "downloads": downloads,
        "failures": failures,
        "faults": sum(failures.values()),
    }


def _count_by_category(df: DataFrame, column: str) -> dict[str, int]:
    return dict(
        df.selectExpr(f"{column} AS category").groupBy("category").count().collect()
    )


def _summarize_run(report: RunReport) -> dict:
    return {
        "run_id": report.run_id,
        "published_batches": report.published,
        "quarantined_batches": report.quarantined,
    }


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="revisory", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    warehouse_jobs = (
        init,
        land,
        load,
        refresh,
        weekly,
        rebuild,
        watch,
        track,
        export,
        profile,
        sql,
    )
    parsers = {}
    for job in (*warehouse_jobs, audit, query):
        parsers[job] = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        parsers[job].set_defaults(job=job)

    for job in warehouse_jobs:
        parsers[job].add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
    for job in (init, query):
        parsers[job].add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
    parsers[init].add_argument(
        "--adopt", nargs="*", default=[], choices=_IMPORTABLE_TABLES
    )
    for job in (land, load, weekly, watch, audit):
        parsers[job].add_argument(
            "--landing", required=job is not load, help="the landing folder"
        )
    for job in (land, load, weekly, watch, audit, rebuild, track):
        parsers[job].add_argument(
            "--prefix", default=DEFAULT_PREFIX, help="where batches are landed"
        )
    for job in (land, weekly):
        source = parsers[job].add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--downloads", help="Parquet table of archives, by content or by path"
        )
        source.add_argument("--inbox", help="folder of <table_id>/<archive>")
        parsers[job].add_argument(
            "--table-id", action="append", help="land only this table"
        )
    for job in (load, watch):
        parsers[job].add_argument(
            "--decompress", action="store_true", help="accept gzip and bzip2 CSV"
        )
    parsers[watch].add_argument(
        "--every", help="keep going at an interval such as '5 minutes'"
    )
    parsers[rebuild].add_argument(
        "--output", required=True, help="root of the new warehouse"
    )
    parsers[export].add_argument("--output", required=True, help="folder of snapshots")
    parsers[profile].add_argument(
        "--columns", nargs="+", default=tables.RAW_CELL_COLUMNS
    )
    parsers[profile].add_argument(
        "--limit", type=int, default=100, help="values per column"
    )
    parsers[sql].add_argument("statement")
    parsers[query].add_argument("name", choices=QUERIES, metavar="name")
    for job in (profile, sql, query):
        parsers[job].add_argument(
            "--output", help="write the whole result here as Parquet"
        )
        parsers[job].add_argument(
            "--show", type=int, default=100, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and print its summary as JSON. Return 1 if it reports any faults."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("revisory").setLevel(logging.INFO)
    spark = build_session()
    if "warehouse" in args:
        args.warehouse = Warehouse(spark, args.warehouse)
    try:
        summary = args.job(spark, args)
    except UnknownTables as error:
        parser.error(str(error))
    if summary is None:
        return 0
    print(json.dumps(summary, sort_keys=True))
    return 1 if summary.get("faults") else 0
