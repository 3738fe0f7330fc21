"""Parse and validate batch metadata from the control table, and find pending batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions import layout
from revisory.functions.numbers import parse_decimal
from revisory.functions.rules import all_failed_rules
from revisory.functions.times import parse_iso_instant
from revisory.operators.ordering import max_row_per_key, with_position
from revisory.operators.skew import salted_join
from revisory.plans.landing.downloads import with_subject
from revisory.session import built_once
from revisory.settings import BROADCAST_BATCHES
from revisory.sources.data_folder import read_table
from revisory.tables import BATCH_CONTROL, BATCH_LEDGER, DATASET_CATALOG

_ARRIVAL_ORDER_COLUMNS = ("source_loaded_at", "source_row_number")
# Later deliveries sort higher. The remaining columns are only deterministic tie-breakers.
DELIVERY_ORDER = (
    *_ARRIVAL_ORDER_COLUMNS,
    *(
        name
        for name in BATCH_CONTROL.columns
        if name not in ("batch_id", *_ARRIVAL_ORDER_COLUMNS)
    ),
)


def parse_record_count(text: Column) -> Column:
    return parse_decimal(text, 18).cast("bigint")


@built_once
def _typed_fields() -> dict[str, Column]:
    ingested_at = parse_iso_instant(F.col("ingested_at_utc"))
    last_modified = parse_iso_instant(F.col("source_last_modified_utc"))
    return {
        "expected_record_count": parse_record_count(F.col("source_record_count")),
        "ingested_at": ingested_at,
        "source_release_ts": F.coalesce(last_modified, ingested_at),
    }


def latest_deliveries(control: DataFrame) -> DataFrame:
    """Return the latest delivery per batch, with its record count and timestamps parsed.

    Unparseable values become null. The release timestamp falls back to the ingestion time if
    the last-modified time is missing or invalid.
    """
    delivery_count = F.count("*").alias("deliveries")
    latest_df = max_row_per_key(control, ["batch_id"], DELIVERY_ORDER, delivery_count)
    return latest_df.withColumns(_typed_fields())


@built_once
def _failed_rules(prefix: str) -> Column:
    product_prefix = F.concat(layout.product_id(F.col("table_id")), F.lit("-"))
    rules = {
        "COUNT": F.expr("expected_record_count > 0"),
        "RELEASE_TIME": F.expr("source_release_ts IS NOT NULL"),
        "INGESTED_AT": F.expr("ingested_at IS NOT NULL"),
        "TABLE": F.expr("dataset_subject IS NOT NULL"),
        "BATCH_ID": F.col("batch_id").rlike(layout.BATCH_ID_PATTERN),
        "PRODUCT": F.col("batch_id").startswith(product_prefix),
        "ARCHIVE_HASH": F.col("source_archive_sha256").rlike(layout.SHA256_PATTERN),
        "DATA_HASH": F.col("data_csv_sha256").rlike(layout.SHA256_PATTERN),
        "DATA_PATH": F.col("data_path") == layout.batch_path(layout.DATA_FILE, prefix),
        "MANIFEST_PATH": F.col("manifest_path")
        == layout.batch_path(layout.MANIFEST_FILE, prefix),
    }
    return all_failed_rules(rules)


def validate_metadata(
    batches: DataFrame, catalog: DataFrame, prefix: str = layout.DEFAULT_PREFIX
) -> DataFrame:
    """Add ``failed_rules`` to rows from :func:`latest_deliveries`; empty if the metadata is valid."""
    enriched_df = with_subject(batches, catalog, "dataset_subject")
    return enriched_df.withColumn("failed_rules", _failed_rules(prefix))


def find_pending(control: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest delivery of every batch that needs processing, with its ``cause``.

    Published batches are never reprocessed. Quarantined batches are retried when redelivered.
    Redelivery is detected against the load time of the last evaluated delivery, if the ledger
    has it, so the check is unaffected by clock skew or stream lag.
    """
    ledger_state = ledger.selectExpr(
        "batch_id",
        "status AS ledger_status",
        "coalesce(judged_loaded_at, processed_at) settled_at",
    )
    cause = F.expr(
        """
        CASE WHEN ledger_status IS NULL THEN 'NEW'
             WHEN ledger_status = 'QUARANTINED' AND source_loaded_at > settled_at THEN 'RETRY'
             WHEN ledger_status NOT IN ('PUBLISHED', 'QUARANTINED') THEN 'RECOVERY' END"""
    )
    return (
        latest_deliveries(control)
        .join(ledger_state, "batch_id", "left")
        .withColumn("cause", cause)
        .filter("cause IS NOT NULL")
        .drop("ledger_status", "settled_at")
    )


def join_batches(df: DataFrame, batches: DataFrame, batch_count: int) -> DataFrame:
    """Inner join ``df`` to ``batches`` on ``batch_id``, adding the release timestamp.

    The batches must have passed the metadata gate. The join key can be heavily skewed, so a
    small batch list is broadcast, and otherwise the largest batches are salted.
    """
    release_times = batches.select("batch_id", "source_release_ts")
    if batch_count <= BROADCAST_BATCHES.of(df.sparkSession):
        return df.join(F.broadcast(release_times), "batch_id")
    return salted_join(df, release_times, ["batch_id"])


def read_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_pending(
        read_table(spark, data_dir, BATCH_CONTROL),
        read_table(spark, data_dir, BATCH_LEDGER),
    )


def control_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest marker delivery per batch, with typed fields and its dataset subject."""
    batches = latest_deliveries(read_table(spark, data_dir, BATCH_CONTROL))
    catalog = read_table(spark, data_dir, DATASET_CATALOG)
    return with_subject(batches, catalog, "dataset_subject").select(
        "batch_id",
        "table_id",
        "dataset_subject",
        "expected_record_count",
        "ingested_at",
        "source_release_ts",
        "source_loaded_at",
        "deliveries",
    )


def control_metadata_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metadata rule each batch fails, so the producer can fix them all at once."""
    batches = latest_deliveries(read_table(spark, data_dir, BATCH_CONTROL))
    validated_df = validate_metadata(
        batches, read_table(spark, data_dir, DATASET_CATALOG)
    )
    return validated_df.selectExpr(
        "batch_id", "table_id", "failed_rules = '' AS passed", "failed_rules"
    )


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's pending batches, numbered in the order they will be applied."""
    pending_df = read_pending(spark, data_dir).select(
        "batch_id", "table_id", "source_release_ts", "source_loaded_at", "cause"
    )
    ranked_df = with_position(
        pending_df, [F.asc_nulls_last("source_release_ts"), "batch_id"]
    )
    return ranked_df.select("batch_id", "position", *pending_df.columns[1:])
