"""Load health views over the batch ledger and the audit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.functions.times import seconds_between
from revisory.plans.load.audit_trail import count_versions
from revisory.plans.load.control import read_pending
from revisory.plans.load.gates import get_high_water_marks
from revisory.session import publish_view
from revisory.sources.data_folder import read_histories, read_table
from revisory.tables import BATCH_LEDGER, OUTCOME_LOG, QUALITY_LOG


def health_view(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "batch_id",
        "table_id",
        "subject",
        "source_release_ts",
        "expected_record_count",
        "actual_record_count",
        "valid_record_count",
        "status",
        "status_reason",
        "first_seen_at",
        "processed_at",
        seconds_between(F.col("first_seen_at"), F.col("processed_at")).alias(
            "processing_seconds"
        ),
        "run_id",
    ).orderBy(F.desc("first_seen_at"), "batch_id")


def quality_view(checks: DataFrame) -> DataFrame:
    return (
        checks.groupBy("batch_id")
        .agg(
            F.expr("count(*) AS check_count"),
            F.expr("count_if(passed) AS passed_check_count"),
            F.expr("count_if(NOT passed AND severity = 'ERROR') AS failed_error_count"),
            F.expr("max(checked_at) AS last_checked_at"),
        )
        .orderBy(F.desc("last_checked_at"), "batch_id")
    )


def reconciliation_view(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        "batch_id",
        "source_records",
        "valid_records",
        "published_records",
        "filtered_records",
        "source_records <=> try_add(valid_records, filtered_records) AS reconciles",
        "recorded_at",
    ).orderBy(F.desc("recorded_at"), "batch_id")


def summarize_acceptance(
    ledger: DataFrame, checks: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Summarize row counts and check results for published batches, per dataset and in total."""
    metric_exprs = {
        "published_batches": "1",
        "expected_rows": "expected_record_count",
        "loaded_rows": "actual_record_count",
        "conformed_rows": "valid_record_count",
        "checks": "check_count",
        "checks_passed": "passed_check_count",
        "checks_failed": "failed_error_count",
        "unchecked_batches": "int(check_count IS NULL)",
        "reconciled_batches": "int(reconciles)",
    }
    published_sums = (
        f"sum(IF(status = 'PUBLISHED', {expr}, 0)) AS {name}"
        for name, expr in metric_exprs.items()
    )
    dataset_totals = (
        ledger.join(quality_view(checks), "batch_id", "left")
        .join(reconciliation_view(outcomes), "batch_id", "left")
        .groupBy("table_id")
        .agg(F.count("*").alias("batches"), *map(F.expr, published_sums))
    )
    grand_total = dataset_totals.selectExpr(
        "'ALL'", "NULL", *(f"sum({name})" for name in ("batches", *metric_exprs))
    )
    is_reconciled = F.expr(
        "published_batches > 0 AND published_batches = reconciled_batches"
    )
    summary = dataset_totals.selectExpr("'DATASET' AS level", "*").union(grand_total)
    return summary.fillna(0).withColumn("reconciles", is_reconciled)


def audit_published_counts(
    ledger: DataFrame, outcomes: DataFrame, *histories: DataFrame
) -> DataFrame:
    """Check that published batches match their recorded version counts and others have none."""
    recorded_counts = outcomes.selectExpr(
        "batch_id", "published_records AS recorded_versions"
    )
    consistent_expr = """
        IF(status <=> 'PUBLISHED',
           recorded_versions <=> stored_versions,
           recorded_versions IS NULL AND stored_versions = 0) AS consistent"""
    return (
        ledger.select("batch_id", "status")
        .join(recorded_counts, "batch_id", "full")
        .join(count_versions(*histories), "batch_id", "full")
        .fillna(0, ["stored_versions"])
        .selectExpr("*", consistent_expr)
    )


def measure_freshness(ledger: DataFrame, pending: DataFrame) -> DataFrame:
    """Count published, quarantined, pending and late-arriving pending batches per table."""
    high_water_marks = get_high_water_marks(ledger)
    processed_counts = ledger.groupBy("table_id").agg(
        F.expr("count_if(status = 'PUBLISHED') AS published_batches"),
        F.expr("count_if(status = 'QUARANTINED') AS quarantined_batches"),
    )
    # table_id is a low-cardinality join key, so pre-aggregate by release time before the join.
    pending_summary = (
        pending.groupBy("table_id", "source_release_ts")
        .agg(F.expr("count(*) AS batches"), F.expr("min(source_loaded_at) AS since"))
        .join(high_water_marks, "table_id", "left")
        .withColumn("late", F.expr("source_release_ts < latest_published_release_ts"))
        .groupBy("table_id")
        .agg(
            F.expr("sum(batches) AS waiting_batches"),
            F.expr("sum(batches) FILTER (WHERE late) AS late_batches"),
            F.expr("max(source_release_ts) AS latest_waiting_release_ts"),
            F.expr("min(since) AS oldest_waiting_since"),
        )
    )
    return (
        processed_counts.join(high_water_marks, "table_id", "full")
        .join(pending_summary, "table_id", "full")
        .fillna(0)
    )


def summarize_quarantine(ledger: DataFrame, pending: DataFrame) -> DataFrame:
    """Count quarantined batches by table and reason, including how many were redelivered."""
    return (
        ledger.filter("status = 'QUARANTINED'")
        .join(pending.select("batch_id", "cause"), "batch_id", "left")
        .groupBy("table_id", "status_reason")
        .agg(
            F.expr("count(*) AS batches"),
            F.expr("count(cause) AS redelivered_batches"),
            F.expr(
                "min(processed_at) FILTER (WHERE cause IS NULL) AS oldest_unanswered_at"
            ),
        )
    )


def batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``batch_health``: status, counts and duration per batch, newest first."""
    return publish_view(
        health_view(read_table(spark, data_dir, BATCH_LEDGER)), "batch_health"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``quality_summary``: passed and failed checks per batch across all runs."""
    return publish_view(
        quality_view(read_table(spark, data_dir, QUALITY_LOG)), "quality_summary"
    )


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return ``reconciliation``: source vs. valid + filtered rows per published batch."""
    outcomes = read_table(spark, data_dir, OUTCOME_LOG)
    return publish_view(reconciliation_view(outcomes), "reconciliation")


def published_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the ledger and outcome log against the version counts in the history tables."""
    return audit_published_counts(
        read_table(spark, data_dir, BATCH_LEDGER),
        read_table(spark, data_dir, OUTCOME_LOG),
        *read_histories(spark, data_dir),
    )


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each dataset's published data lags behind its latest delivery."""
    ledger = read_table(spark, data_dir, BATCH_LEDGER)
    return measure_freshness(ledger, read_pending(spark, data_dir))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantined batches by reason, with the oldest timestamp still awaiting redelivery."""
    ledger = read_table(spark, data_dir, BATCH_LEDGER)
    return summarize_quarantine(ledger, read_pending(spark, data_dir))


def acceptance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance metrics for warehouse sign-off, per dataset and in total."""
    input_tables = (BATCH_LEDGER, QUALITY_LOG, OUTCOME_LOG)
    return summarize_acceptance(
        *(read_table(spark, data_dir, table) for table in input_tables)
    )
