"""Compute batch identifiers for downloaded archives and validate their contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions import layout
from revisory.functions.rules import first_failed_rule
from revisory.session import materialize, scratch_path, repartition_for_parallelism
from revisory.sources.archives import (
    extract_data_csv,
    fingerprint_file,
    inspect_archive,
)
from revisory.sources.data_folder import read_table
from revisory.sources.folder import Folder
from revisory.tables import SOURCE_ARCHIVES

# Columns required in every data CSV: area ID, area name, year and value.
REQUIRED_HEADERS = ("DGUID", "GEO", "REF_DATE", "VALUE")


def with_batch_identity(
    downloads: DataFrame, prefix: str = layout.DEFAULT_PREFIX
) -> DataFrame:
    """Add each download's SHA-256, batch ID and landing paths, all null for an empty download.

    The archive is read from the ``content`` column if present, otherwise from the URI in ``path``.
    """
    if "content" in downloads.columns:
        hashed_df = downloads.selectExpr(
            "*",
            "IF(length(content) > 0, sha2(content, 256), NULL) AS sha256",
            "coalesce(length(content), 0L) AS size_bytes",
        )
    else:
        files = repartition_for_parallelism(downloads, "path").withColumn(
            "file", fingerprint_file("path")
        )
        hashed_df = files.select(*downloads.columns, "file.*")
    product_id = layout.product_id(F.col("table_id")).alias("product_id")
    return (
        hashed_df.select(*downloads.columns, product_id, "sha256", "size_bytes")
        .withColumn("batch_id", layout.batch_id(F.col("table_id"), F.col("sha256")))
        .withColumns(
            {
                "archive_path": layout.batch_path(layout.ARCHIVE_FILE, prefix),
                "data_path": layout.batch_path(layout.DATA_FILE, prefix),
                "manifest_path": layout.batch_path(layout.MANIFEST_FILE, prefix),
                "ready_path": layout.batch_path(layout.MARKER_FILE, prefix),
            }
        )
    )


def with_subject(df: DataFrame, catalog: DataFrame, name: str = "subject") -> DataFrame:
    """Add the catalog subject for each ``table_id``, or null if the table is unknown."""
    subject_lookup = catalog.select("table_id", F.col("subject").alias(name))
    return df.join(F.broadcast(subject_lookup), "table_id", "left")


def get_earliest_downloads(downloads: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest download per key, which is the one recorded in the manifest."""
    earliest = F.min_by(F.struct("*"), F.struct("fetched_at", "download_id"))
    return downloads.groupBy(*keys).agg(earliest.alias("first")).select("first.*")


def missing_headers(data: Column) -> Column:
    """Return the required columns missing from an inspected archive's CSV header."""
    return F.array_except(F.lit(list(REQUIRED_HEADERS)), data["header"])


def csv_error(data: Column) -> Column:
    """Return the error code for an inspected archive's data CSV, or null if it is valid."""
    return first_failed_rule(
        {
            "MALFORMED_CSV": data["header"].isNotNull(),
            "MISSING_COLUMNS": F.array_size(missing_headers(data)) == 0,
            "NO_RECORDS": data["record_count"] > 0,
        }
    )


def extract_archives(downloads: DataFrame, output: Folder) -> DataFrame:
    """Extract each valid archive's data CSV to ``output`` and return a result for every archive.

    Files are named by SHA-256, in a directory named after the first two hex digits. This
    deduplicates identical files and prevents path traversal by member names like ``../x.csv``.
    """
    inspected_df = downloads.withColumn("data", inspect_archive("content", parse=False))
    target_path = F.expr("concat(left(data.sha256, 2), '/', data.sha256, '.csv')")
    return materialize(
        inspected_df.select(
            "download_id",
            "data.member",
            "data.sha256",
            "data.size_bytes",
            "data.error",
            extract_data_csv(output, target_path, "content").alias("written"),
        )
    ).drop("written")


def validate_csvs(downloads: DataFrame) -> DataFrame:
    """Validate the CSV header and count the records of every extractable download."""
    data = F.col("data")
    return (
        downloads.select("download_id", inspect_archive("content").alias("data"))
        .filter("data.error IS NULL")
        .select(
            "download_id",
            F.array_size(data["header"]).alias("column_count"),
            F.array_join(missing_headers(data), ",").alias("missing_columns"),
            "data.record_count",
            csv_error(data).alias("error"),
        )
    )


def archive_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each download so that identical content always maps to the same batch folder."""
    return (
        with_batch_identity(read_table(spark, data_dir, SOURCE_ARCHIVES))
        .drop("source_url", "source_last_modified", "fetched_at", "content")
        .withColumn("error", F.when(F.col("size_bytes") == 0, "EMPTY_DOWNLOAD"))
    )


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the single data CSV from each archive, rejecting corrupt or ambiguous archives."""
    downloads = read_table(spark, data_dir, SOURCE_ARCHIVES)
    return extract_archives(downloads, Folder(scratch_path(spark, "extracted")))


def csv_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each data CSV for the required columns and count its records."""
    return validate_csvs(read_table(spark, data_dir, SOURCE_ARCHIVES))
