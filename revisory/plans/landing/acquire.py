"""Landing downloads as immutable, content-addressed batch folders.

The landing folder is the only state. Every file is written once and the ready marker is written
last, so if a run is interrupted, loses executors or races another run, the next run completes it.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions import layout
from revisory.functions.rules import first_failed_rule
from revisory.operators.skew import find_hot_keys, salted_join
from revisory.plans.landing.downloads import (
    csv_error,
    get_earliest_downloads,
    with_batch_identity,
    with_subject,
)
from revisory.plans.landing.manifests import batch_files, manifest_json, read_manifests
from revisory.plans.landing.markers import marker_csv, read_markers
from revisory.session import (
    run_concurrently,
    materialize,
    scratch_path,
    repartition_for_parallelism,
)
from revisory.sources.archives import inspect_archive, spool_archive, store_release
from revisory.sources.data_folder import read_table, create_scratch_landing
from revisory.sources.files import (
    claim_file,
    few_files_at_once,
    file_content,
    file_sha256,
    file_size,
    list_files,
    sole_writer,
)
from revisory.sources.folder import Folder
from revisory.tables import (
    DATASET_CATALOG,
    LANDING_OBJECTS,
    MARKER_COLUMNS,
    SOURCE_ARCHIVES,
)

# Downloads with the same table and checksum are the same release.
_RELEASE_KEY = ("table_id", "sha256")


class UnknownTables(ValueError):
    """Raised, before anything is written, when requested tables are missing from the catalog."""


@dataclass(frozen=True)
class PendingAcquisition:
    """An acquisition that has written everything except its ready markers."""

    downloads: DataFrame
    releases: DataFrame


def acquire(
    downloads: DataFrame,
    catalog: DataFrame,
    landing: Folder,
    table_ids: Collection[str] | None = None,
    prefix: str = layout.DEFAULT_PREFIX,
) -> DataFrame:
    """Land the downloads, optionally filtered to ``table_ids``, and return an outcome for each.

    The first download of a new release is CREATED and any replay is SKIPPED. A download that
    cannot be landed is FAILED with an error and does not block the others.
    """
    if table_ids is not None:
        is_selected = F.col("table_id").isin(*table_ids)
        known_ids = {row.table_id for row in catalog.filter(is_selected).collect()}
        if unknown_ids := sorted(set(table_ids) - known_ids):
            raise UnknownTables(f"The catalog has no table {', '.join(unknown_ids)}")
        downloads = downloads.filter(is_selected)
    with sole_writer(downloads.sparkSession, landing):
        return write_ready_markers(
            land_files(downloads, catalog, landing, prefix), landing
        )


def land_files(
    downloads: DataFrame,
    catalog: DataFrame,
    landing: Folder,
    prefix: str = layout.DEFAULT_PREFIX,
) -> PendingAcquisition:
    """Write the archive, data file and manifest of every valid release that has no marker yet.

    Only paths are shuffled: archives supplied as bytes are spooled to files by the task that reads
    them. Replays are not extracted, and duplicate downloads of a new release are extracted once.
    """
    identified = with_subject(with_batch_identity(downloads, prefix), catalog)
    is_eligible = F.expr("subject IS NOT NULL AND sha256 IS NOT NULL")
    if "content" in downloads.columns:
        spool_dir = Folder(scratch_path(downloads.sparkSession, "archives"))
        content = F.when(is_eligible, F.col("content"))
        path = spool_archive(spool_dir, landing, content, "sha256", "ready_path")
    else:
        marker_size = file_size(landing, F.when(is_eligible, F.col("ready_path")))
        path = F.when(marker_size.isNull(), F.col("path"))
    identified = _materialize_file_pass(
        identified.withColumn("path", path).drop("content")
    )

    releases = repartition_for_parallelism(
        get_earliest_downloads(identified.filter(is_eligible), *_RELEASE_KEY),
        "download_id",
    )
    validated = _validate_releases(
        releases.withColumn("replay", F.col("path").isNull()), landing
    )
    validated = _materialize_file_pass(validated.drop("manifest_file", "manifest"))
    is_intact = store_release(
        landing,
        F.expr("IF(error IS NULL, path, NULL)"),
        *(
            "archive_path",
            "sha256",
            "data_path",
            "data.sha256",
            "manifest_path",
            manifest_json(),
        ),
    )
    landed = validated.select(
        *(
            *_RELEASE_KEY,
            "download_id",
            "batch_id",
            "manifest_path",
            "ready_path",
            "replay",
        ),
        F.when(~is_intact, "OBJECT_CONFLICT").otherwise(F.col("error")).alias("error"),
    )
    return PendingAcquisition(identified, _materialize_file_pass(landed))


def _materialize_file_pass(df: DataFrame) -> DataFrame:
    """Materialize one file I/O pass. Passes chained in a task would each hold a Python worker."""
    with few_files_at_once(df.sparkSession):
        return materialize(df)


def _manifest_is_valid() -> Column:
    return F.expr("reason IS NULL AND manifest.source_archive.sha256 = sha256")


def _validate_releases(releases: DataFrame, landing: Folder) -> DataFrame:
    """Validate each new archive and any files that an earlier run left in its batch folder."""

    def path_if_new(path_column: str) -> Column:
        return F.when(~F.col("replay"), F.col(path_column))

    inspected = releases.withColumns(
        {
            "data": inspect_archive("path"),
            "stored_archive": file_sha256(landing, path_if_new("archive_path")),
            "stored_data": file_sha256(landing, path_if_new("data_path")),
            "manifest_file": file_content(landing, path_if_new("manifest_path")),
        }
    )
    folder_error = first_failed_rule(
        {
            "OBJECT_CONFLICT": F.expr(
                "(stored_archive <> sha256 OR stored_data <> data.sha256) IS NOT TRUE"
            ),
            "BAD_MANIFEST": F.col("manifest_file").isNull() | _manifest_is_valid(),
        }
    )
    error = F.coalesce("data.error", csv_error(F.col("data")), folder_error)
    return read_manifests(inspected).withColumn(
        "error", F.when(~F.col("replay"), error)
    )


def write_ready_markers(acquisition: PendingAcquisition, landing: Folder) -> DataFrame:
    """Write the ready markers and return the outcome of every download.

    Each marker is built from the stored manifest. If an earlier or concurrent run wrote that
    manifest, its ingestion time is preserved.
    """
    manifest = file_content(landing, "manifest_path")
    stored_manifests = read_manifests(
        _materialize_file_pass(
            acquisition.releases.withColumn("manifest_file", manifest)
        )
    )
    error = F.coalesce(
        "error", first_failed_rule({"BAD_MANIFEST": _manifest_is_valid()})
    )
    marker_path = F.expr("IF(error IS NULL AND NOT replay, ready_path, NULL)")
    was_created = claim_file(landing, marker_path, marker_csv())
    marker_writes = stored_manifests.withColumn("error", error).select(
        *_RELEASE_KEY,
        "error",
        F.when(was_created, F.col("download_id")).alias("created_by"),
    )
    outcomes, hot = run_concurrently(
        marker_writes.sparkSession,
        lambda: _materialize_file_pass(marker_writes),
        lambda: find_hot_keys(acquisition.downloads, _RELEASE_KEY),
    )
    error = F.expr(
        "CASE WHEN subject IS NULL THEN 'UNKNOWN_TABLE' WHEN size_bytes IS NULL THEN 'MISSING_FILE'"
        " WHEN size_bytes = 0 THEN 'EMPTY_DOWNLOAD' ELSE error END"
    )
    outcome_sql = (
        "CASE WHEN error IS NOT NULL THEN 'FAILED' WHEN download_id = created_by THEN 'CREATED'"
        " ELSE 'SKIPPED' END AS outcome"
    )
    return (
        salted_join(acquisition.downloads, outcomes, _RELEASE_KEY, "left", hot)
        .withColumn("error", error)
        .selectExpr(
            "download_id",
            "table_id",
            "batch_id",
            outcome_sql,
            "error",
            "manifest_path",
            "ready_path",
        )
    )


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Folder]:
    return (
        read_table(spark, data_dir, SOURCE_ARCHIVES),
        read_table(spark, data_dir, DATASET_CATALOG),
        create_scratch_landing(spark, data_dir),
    )


def acquire_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloads, skipping replays and completing partially landed batches."""
    return acquire(*_load_inputs(spark, data_dir))


def ready_marker_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the downloads and return each new batch's marker as the warehouse will read it."""
    downloads, catalog, landing = _load_inputs(spark, data_dir)
    created = acquire(downloads, catalog, landing).filter("outcome = 'CREATED'")
    marker_files = created.select(
        F.col("ready_path").alias("path"),
        file_size(landing, "ready_path").alias("size_bytes"),
    )
    return read_markers(materialize(marker_files), landing).select(*MARKER_COLUMNS)


def acquire_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an acquisition before it writes markers, rerun it, and list completed batches' files.

    No state is passed between the runs: the second infers the remaining work from the folder.
    """
    downloads, catalog, landing = _load_inputs(spark, data_dir)
    land_files(downloads, catalog, landing)
    acquire(downloads, catalog, landing)

    listing = batch_files(_materialize_file_pass(list_files(spark, landing)))
    is_payload = F.col("file_name").isin(layout.ARCHIVE_FILE, layout.DATA_FILE)
    files = _materialize_file_pass(
        listing.filter(F.col("file_name").isin(*layout.BATCH_FILES)).withColumns(
            {
                "sha256": file_sha256(landing, F.when(is_payload, F.col("path"))),
                "size_bytes": F.when(is_payload, F.col("size_bytes")),
            }
        )
    )
    markers = files.filter(F.col("file_name") == layout.MARKER_FILE)
    existing_files = read_table(spark, data_dir, LANDING_OBJECTS).selectExpr(
        "path", "'EXISTING' origin"
    )
    return (
        files.join(markers, ["table_id", "batch_id"], "left_semi")
        .join(existing_files, "path", "left")
        .selectExpr(
            "path", "coalesce(origin, 'WRITTEN') AS origin", "sha256", "size_bytes"
        )
    )
