"""Ingest landing files: markers into the control table, and data files into the raw table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions import layout
from revisory.plans.landing.markers import MARKER_ERROR_CODES, read_markers
from revisory.plans.load.control import (
    validate_metadata,
    find_pending,
    latest_deliveries,
)
from revisory.plans.load.run import RunReport, process_batches
from revisory.session import (
    run_concurrently,
    materialize,
    scratch_path,
    repartition_for_parallelism,
)
from revisory.sources.compressed import DecompressingFolder, prepare_text
from revisory.sources.csv_files import detect_csv_error, scan_csv
from revisory.sources.data_folder import (
    create_scratch_landing,
    create_scratch_warehouse,
)
from revisory.sources.files import list_files_below, list_shallow_entries
from revisory.sources.folder import Folder
from revisory.sources.warehouse import Snapshot, Warehouse
from revisory.tables import (
    BATCH_CONTROL,
    BATCH_LEDGER,
    DATA_FILES,
    DATASET_CATALOG,
    MARKER_FILES,
    RAW_CELL_COLUMNS,
    SOURCE_ROWS,
    TRANSFER_OBJECTS,
)


def ingest_markers(
    warehouse: Warehouse,
    landing: Folder,
    entries: DataFrame | None = None,
    decompress: bool = False,
) -> int:
    """Append records from new markers to the control table and return the number of new files.

    ``entries`` lists the files and folders to scan (all by default). Folders with an accepted
    marker are skipped. A marker with any invalid record is rejected entirely, and is retried only
    if the file changes. Each marker is tracked in ``marker_files`` in the same transaction as its
    records, so ingestion is idempotent. With ``decompress``, markers may be gzip or bzip2.
    """
    spark = warehouse.spark
    with warehouse.changes() as txn:
        candidates = (
            list_shallow_entries(spark, landing) if entries is None else entries
        )
        # Count before materializing, so a scan that finds no new markers writes nothing.
        listing = _find_new_markers(candidates, landing, txn.before).persist()
        try:
            if not (new_file_count := listing.count()):
                return 0
            new_markers = materialize(listing, spark)
        finally:
            listing.unpersist()

        text_folder = _resolve_text_folder(spark, landing, decompress)
        records, scan_time = run_concurrently(
            spark,
            lambda: materialize(read_markers(new_markers, text_folder)),
            lambda: _timestamp_after_ledger(txn.started_at, txn.before),
        )
        top_error_rank = F.min(
            F.find_in_set("fault", F.lit(",".join(MARKER_ERROR_CODES)))
        )
        file_stats = records.groupBy("source_file").agg(
            F.count("source_row_number").alias("record_count"),
            F.get(F.lit(list(MARKER_ERROR_CODES)), top_error_rank - 1).alias(
                "rejection"
            ),
        )
        files = (
            new_markers.withColumnRenamed("path", "source_file")
            .join(file_stats, "source_file", "left")
            .fillna(0, ["record_count"])
        )
        rejected_files = (
            records.filter("fault IS NOT NULL").select("source_file").distinct()
        )
        valid_records = records.join(rejected_files, "source_file", "left_anti").drop(
            "fault"
        )
        audit_columns = {"source_loaded_at": scan_time}
        run_concurrently(
            spark,
            lambda: txn.upsert(MARKER_FILES, files.withColumns(audit_columns)),
            lambda: txn.append(BATCH_CONTROL, valid_records.withColumns(audit_columns)),
        )
    return new_file_count


def _find_new_markers(
    entries: DataFrame, landing: Folder, state: Snapshot
) -> DataFrame:
    suffix = f"/{layout.MARKER_FILE}"
    seen = state.read(MARKER_FILES).alias("seen")
    is_accepted = F.expr(
        f"seen.source_file = concat(path, '{suffix}') AND seen.rejection IS NULL"
    )
    is_processed = F.expr(
        "path = seen.source_file AND (seen.rejection IS NULL"
        " OR seen.size_bytes = found.size_bytes AND seen.written_at = found.written_at)"
    )
    files = list_files_below(entries.join(seen, is_accepted, "left_anti"), landing)
    markers = files.filter(F.col("path").endswith(suffix)).alias("found")
    return markers.join(seen, is_processed, "left_anti")


def _resolve_text_folder(
    spark: SparkSession, landing: Folder, decompress: bool
) -> Folder:
    return (
        DecompressingFolder(landing, Folder(scratch_path(spark, "unpacked")))
        if decompress
        else landing
    )


def _timestamp_after_ledger(now: datetime, state: Snapshot) -> Column:
    """Return ``now``, or a time just after the latest ledger timestamp if that is later.

    This ensures a new delivery is detected as new even if clock skew put the ledger ahead.
    """
    max_ts_expr = F.max(F.unix_micros(F.greatest("processed_at", "judged_loaded_at")))
    max_micros = (
        state.read(BATCH_LEDGER).agg(max_ts_expr).first()[0]
        if state.version(BATCH_LEDGER)
        else 0
    )
    return F.greatest(F.lit(now), F.timestamp_micros(F.lit((max_micros or 0) + 1)))


def load_raw(
    warehouse: Warehouse,
    landing: Folder,
    prefix: str = layout.DEFAULT_PREFIX,
    decompress: bool = False,
) -> None:
    """Append the data files of pending batches with valid metadata to the raw table.

    Cells are stored as positional strings, and are retained even if a quality gate rejects their
    batch. Each file is tracked in ``data_files`` in the same transaction as its rows, so retries
    are idempotent. A missing or corrupt file yields no rows, is recorded with its error, and is
    retried while its batch is pending. With ``decompress``, files may be gzip or bzip2.
    """
    _backfill_data_files(warehouse)
    text_folder = _resolve_text_folder(warehouse.spark, landing, decompress)
    with warehouse.changes() as txn:
        snapshot = txn.before
        pending = find_pending(
            snapshot.read(BATCH_CONTROL), snapshot.read(BATCH_LEDGER)
        )
        validated = validate_metadata(pending, snapshot.read(DATASET_CATALOG), prefix)
        # Only open paths that pass metadata validation.
        valid_paths = validated.filter("failed_rules = ''").selectExpr(
            "table_id", "batch_id", "data_path AS path"
        )
        loaded = snapshot.read(DATA_FILES).filter("record_count > 0")
        to_load = repartition_for_parallelism(
            valid_paths.join(loaded, "batch_id", "left_anti"), "path"
        )
        files = materialize(
            to_load.withColumn("text", prepare_text(text_folder, "path")).select(
                *valid_paths.columns, "text.*"
            )
        )
        if files.isEmpty():
            return

        # Metadata validation guarantees that each path encodes its control row's table and batch IDs.
        raw_rows = txn.append(
            SOURCE_ROWS,
            scan_csv(files, text_folder, RAW_CELL_COLUMNS)
            .filter("number IS NOT NULL")
            .selectExpr(
                "substring_index(substring_index(path, '/', -3), '/', 1) AS table_id",
                "substring_index(substring_index(path, '=', -1), '/', 1) AS batch_id",
                *RAW_CELL_COLUMNS,
                "path AS source_file",
                "number AS source_row_number",
            )
            .withColumn("source_loaded_at", F.lit(txn.started_at)),
        )
        path_to_diagnose = F.expr("IF(error IS NULL AND count IS NULL, path, NULL)")
        load_attempts = files.join(
            raw_rows.groupBy("batch_id").count(), "batch_id", "left"
        ).select(
            *(
                F.col("path").alias("source_file"),
                "table_id",
                "batch_id",
                "compression",
            ),
            F.lit(txn.run_id).alias("run_id"),
            F.coalesce("error", detect_csv_error(text_folder, path_to_diagnose)).alias(
                "error"
            ),
            F.coalesce("count", F.lit(0)).alias("record_count"),
        )
        txn.append(DATA_FILES, load_attempts)


def _backfill_data_files(warehouse: Warehouse) -> None:
    """Backfill ``data_files`` from any existing raw rows before the first load."""
    with warehouse.changes() as txn:
        if txn.before.version(SOURCE_ROWS) and not txn.before.version(DATA_FILES):
            rows_by_file = txn.before.read(SOURCE_ROWS).groupBy(
                "source_file", "table_id", "batch_id"
            )
            null_columns = dict.fromkeys(
                ("run_id", "compression", "error"), F.lit(None)
            )
            counts = rows_by_file.agg(F.count("*").alias("record_count"))
            txn.append(DATA_FILES, counts.withColumns(null_columns))


def process_landing(
    warehouse: Warehouse,
    landing: Folder,
    prefix: str = layout.DEFAULT_PREFIX,
    decompress: bool = False,
) -> RunReport:
    """Ingest new landing files, apply the quality gates and merge passing batches into history."""
    ingest_markers(warehouse, landing, decompress=decompress)
    load_raw(warehouse, landing, prefix, decompress)
    return process_batches(warehouse, prefix=prefix)


def ingest_ready_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder's ready markers into the control table, with file lineage."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_markers(warehouse, create_scratch_landing(spark, data_dir))
    return warehouse.read(BATCH_CONTROL)


def rejected_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected and empty markers with the reason, so their batches do not stall unnoticed."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_markers(warehouse, create_scratch_landing(spark, data_dir))
    return (
        warehouse.read(MARKER_FILES)
        .filter("rejection IS NOT NULL OR record_count = 0")
        .selectExpr(
            "source_file",
            "size_bytes",
            "record_count",
            "coalesce(rejection, 'NO_RECORDS') reason",
        )
    )


def load_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data files referenced by valid markers into the raw table, with row lineage."""
    landing = create_scratch_landing(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, DATASET_CATALOG)
    ingest_markers(warehouse, landing)
    load_raw(warehouse, landing)
    return warehouse.read(SOURCE_ROWS)


def load_compressed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that may be compressed or corrupt, and return the load result of each data file."""
    landing = create_scratch_landing(spark, data_dir, TRANSFER_OBJECTS)
    warehouse = create_scratch_warehouse(spark, data_dir, DATASET_CATALOG)
    ingest_markers(warehouse, landing, decompress=True)
    load_raw(warehouse, landing, decompress=True)
    deliveries = latest_deliveries(warehouse.read(BATCH_CONTROL))
    rows_by_batch = warehouse.read(SOURCE_ROWS).groupBy("batch_id")
    cell_counts = rows_by_batch.agg(
        sum(F.count(cell) for cell in RAW_CELL_COLUMNS).alias("cells")
    )
    return (
        warehouse.read(DATA_FILES)
        .join(deliveries.select("batch_id", "expected_record_count"), "batch_id")
        .join(cell_counts, "batch_id", "left")
        .selectExpr(
            *("batch_id", "table_id", "compression", "error", "expected_record_count"),
            *("record_count AS loaded_rows", "coalesce(cells, 0) AS filled_cells"),
        )
    )
