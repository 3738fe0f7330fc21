"""Audits of the landing folder: incomplete batches, modified files and header drift.

The audits run on a file index with one ``(path, size_bytes, written_at, sha256, content)`` row
per file. They only read ``content`` for manifests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions import layout
from revisory.functions.rules import all_failed_rules
from revisory.operators.skew import salted_join
from revisory.plans.landing.manifests import (
    ARTIFACTS,
    batch_files,
    read_landed_manifests,
)
from revisory.session import materialize
from revisory.sources.data_folder import read_table
from revisory.sources.files import file_content, file_sha256, list_files
from revisory.sources.folder import Folder
from revisory.tables import LANDING_OBJECTS


def index_objects(objects: DataFrame) -> DataFrame:
    """Build the file index from a table that holds the files' bytes."""
    return objects.withColumns(
        {
            "size_bytes": F.length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )


def index_folder(
    spark: SparkSession, landing: Folder, checksums: bool = True
) -> DataFrame:
    """Build the file index from a live folder. Computing checksums reads every file in full."""
    path = F.col("path")
    is_manifest = path.endswith(f"/{layout.MANIFEST_FILE}")
    index_columns = {
        "sha256": (
            file_sha256(landing, path) if checksums else F.lit(None).cast("string")
        ),
        "content": file_content(landing, F.when(is_manifest, path)),
    }
    return materialize(list_files(spark, landing).withColumns(index_columns))


def take_inventory(index: DataFrame, prefix: str = layout.DEFAULT_PREFIX) -> DataFrame:
    """Classify batches as READY, HALF_LANDED (no marker) or BROKEN (marker but missing files)."""
    has_file = {
        name: F.bool_or(F.col("file_name") == name) for name in layout.BATCH_FILES
    }
    missing_files = all_failed_rules(has_file)
    state = (
        F.when(missing_files == "", "READY")
        .when(has_file[layout.MARKER_FILE], "BROKEN")
        .otherwise("HALF_LANDED")
    )
    return (
        batch_files(index, prefix)
        .groupBy("table_id", "batch_id")
        .agg(
            state.alias("state"),
            missing_files.alias("missing_files"),
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def _valid_manifests(index: DataFrame, prefix: str, *fields: str) -> DataFrame:
    """Return the valid manifests, materializing before the filter so each is parsed only once."""
    validated = read_landed_manifests(index, prefix).select(
        "table_id", "batch_id", "reason", *(f"manifest.{name}" for name in fields)
    )
    return materialize(validated).filter("reason IS NULL").drop("reason")


def audit_integrity(index: DataFrame, prefix: str = layout.DEFAULT_PREFIX) -> DataFrame:
    """Check each artifact in a valid manifest and report it as INTACT, ABSENT or CONFLICT."""
    stack_args = ", ".join(
        f"'{a}', {a}.path, {a}.sha256, {a}.size_bytes" for a in ARTIFACTS
    )
    expected = _valid_manifests(index, prefix, *ARTIFACTS).selectExpr(
        "table_id",
        "batch_id",
        f"stack(2, {stack_args}) AS (artifact, path, expected_sha256, expected_size_bytes)",
    )
    actual = index.selectExpr(
        "path", "sha256 AS actual_sha256", "size_bytes AS actual_size_bytes"
    )
    verdict_sql = """
        CASE WHEN actual_size_bytes IS NULL THEN 'ABSENT'
             WHEN actual_sha256 = expected_sha256 AND actual_size_bytes = expected_size_bytes
             THEN 'INTACT'
             ELSE 'CONFLICT' END AS verdict"""
    return salted_join(expected, actual, ["path"], "left").selectExpr(
        *expected.columns, "actual_sha256", "actual_size_bytes", verdict_sql
    )


def find_header_drift(
    index: DataFrame, prefix: str = layout.DEFAULT_PREFIX
) -> DataFrame:
    """Return batches whose header is not their table's most frequent, with the first mismatch."""
    headers = _valid_manifests(index, prefix, "source_columns")
    baseline_headers = (
        headers.groupBy("table_id", "source_columns")
        .agg(F.struct(-F.count("*"), F.min("batch_id")).alias("rank"))
        .groupBy("table_id")
        .agg(F.min_by("source_columns", "rank").alias("usual"))
    )
    first_difference_sql = (
        "int(array_position(zip_with(usual, source_columns, (a, b) -> a <=> b), false))"
    )
    return (
        salted_join(headers, baseline_headers, ["table_id"])
        .filter("source_columns <> usual")
        .withColumn("first_difference", F.expr(first_difference_sql))
        .selectExpr(
            "table_id",
            "batch_id",
            "array_size(source_columns) AS column_count",
            "first_difference",
            "get(usual, first_difference - 1) AS expected_name",
            "get(source_columns, first_difference - 1) AS found_name",
        )
    )


def _load_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_objects(read_table(spark, data_dir, LANDING_OBJECTS))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch folders by state, so that operators can find the stuck ones."""
    return take_inventory(_load_file_index(spark, data_dir))


def landing_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that landed files still match the checksums and sizes in their manifests."""
    return audit_integrity(_load_file_index(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed CSVs with an unexpected column layout, which a positional load would misread."""
    return find_header_drift(_load_file_index(spark, data_dir))
