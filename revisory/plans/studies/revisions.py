"""Analysis of revisions to published values, and change previews for pending releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.datasets import LABOUR, POPULATION
from revisory.functions.bit_sets import count_distinct_in_word, bitmap_word_index
from revisory.functions.numbers import decimals_to_doubles, percent_change
from revisory.operators.intervals import overlap_join
from revisory.operators.ordering import with_sequence_columns
from revisory.operators.placement import BUCKET_COLUMN
from revisory.operators.skew import find_hot_keys, add_salt, salted_join
from revisory.operators.versions import union_stored_and_released, version_order
from revisory.plans.load.conform import conform_unhashed
from revisory.session import materialize
from revisory.sources.data_folder import read_histories, read_table
from revisory.tables import SOURCE_ROWS

_CHANGE_TYPES = ("new", "unchanged", "respelled", "revised")


def list_revisions(history_df: DataFrame) -> DataFrame:
    """Return the population versions whose value differs from the previous version's."""
    key = POPULATION.key
    versions_df = history_df.select(
        *key, "population", "batch_id", "record_hash", "valid_from_ts", "valid_to_ts"
    )
    hot_keys = find_hot_keys(versions_df, key)
    numbered_df = with_sequence_columns(
        versions_df,
        key,
        version_order(),
        previous=["population"],
        number="version_number",
        hot=hot_keys,
    )
    changes_df = numbered_df.filter("population IS DISTINCT FROM previous_population")
    occurrences_df = with_sequence_columns(
        changes_df,
        [*key, "population"],
        ["version_number"],
        number="turn",
        hot=hot_keys,
    )
    return occurrences_df.filter("version_number > 1").select(
        *key,
        "version_number",
        "batch_id",
        F.col("valid_from_ts").alias("revised_at"),
        "previous_population",
        "population",
        percent_change(F.col("population"), F.col("previous_population")).alias(
            "revision_pct"
        ),
        (F.col("turn") > 1).alias("is_revert"),
    )


def summarize_revisions(history_df: DataFrame) -> DataFrame:
    """Aggregate the change from each key's first to latest version, by labour metric and year."""
    version = F.struct(*version_order(), "metric_value")
    revision = F.max(version)["metric_value"] - F.min(version)["metric_value"]
    return (
        history_df.groupBy(*LABOUR.key)
        .agg(F.count("*").alias("versions"), revision.alias("revision"))
        .groupBy("metric_name", "ref_year")
        .agg(
            F.expr("count(*) AS cma_count"),
            F.expr("sum(versions) AS version_count"),
            F.expr("count_if(revision <> 0) AS revised_count"),
            F.expr("double(sum(revision)) / count(*) AS mean_revision"),
            F.expr("double(sum(abs(revision))) / count(*) AS mean_absolute_revision"),
            F.expr("double(max(abs(revision))) AS max_absolute_revision"),
        )
    )


def align_vintages(population: DataFrame, labour: DataFrame) -> DataFrame:
    """Join population and unemployment-rate versions whose validity intervals overlap."""
    interval_columns = ("cma_dguid", "ref_year", "valid_from_ts", "valid_to_ts")
    joined_df = overlap_join(
        population.selectExpr(
            *interval_columns, "population", "batch_id AS population_batch_id"
        ),
        labour.filter("metric_name = 'Unemployment rate'").selectExpr(
            *interval_columns,
            "metric_value AS unemployment_rate_pct",
            "batch_id AS labour_batch_id",
        ),
        POPULATION.key,
    )
    return joined_df.select(
        *interval_columns,
        "population",
        "unemployment_rate_pct",
        "population_batch_id",
        "labour_batch_id",
    )


def preview_releases(records_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare each batch of labour records independently against the history's current rows.

    Keys absent from a batch are counted without being listed, which would take batches x keys
    rows. The count is the current keys in the batch's areas minus the current keys in the batch.
    """
    key = list(LABOUR.key)
    stored_df = current_df = history_df.filter("is_current").select(
        *key, "record_hash", "metric_value"
    )
    incoming_df = materialize(
        records_df.drop("cma_name", "province_name", "unit"), compression="zstd"
    )
    if hot_areas := find_hot_keys(incoming_df, ["cma_dguid"]):
        incoming_df, stored_df = add_salt(incoming_df, current_df, hot_areas)
        key.append("_salt")
    match_flags = {
        flag: F.bool_or("is_stored").over(
            Window.partitionBy(BUCKET_COLUMN, *key, *match_columns)
        )
        for flag, match_columns in (
            ("has_hash", ["record_hash"]),
            ("has_value", ["metric_value"]),
            ("has_key", []),
        )
    }

    change_type_sql = """CASE WHEN has_hash THEN 'unchanged' WHEN has_value THEN 'respelled'
                   WHEN has_key THEN 'revised' ELSE 'new' END"""
    bitmap_keys = ("cma_dguid", "metric_name", bitmap_word_index("ref_year"))
    area_changes_df = (
        union_stored_and_released(stored_df, incoming_df, key)
        .withColumns(match_flags)
        .filter("NOT is_stored")
        .withColumn("kind", F.expr(change_type_sql))
        .groupBy("batch_id", *bitmap_keys, "has_key")
        .agg(
            count_distinct_in_word("ref_year").alias("years"),
            *(
                F.expr(f"count_if(kind = '{kind}') AS {kind}_rows")
                for kind in _CHANGE_TYPES
            ),
        )
        .groupBy("batch_id", "cma_dguid")
        .agg(
            F.expr("sum(IF(has_key, years, 0)) AS mentioned_keys"),
            *(F.expr(f"sum({kind}_rows) AS {kind}_rows") for kind in _CHANGE_TYPES),
        )
    )
    # A stored key with a null year forms its own bitmap word group and counts as one key.
    area_key_counts_df = (
        current_df.groupBy(*bitmap_keys)
        .agg(F.coalesce(count_distinct_in_word("ref_year"), F.lit(1)).alias("years"))
        .groupBy("cma_dguid")
        .agg(F.sum("years").alias("count"))
    )
    return (
        salted_join(
            area_changes_df, area_key_counts_df, ["cma_dguid"], "left", hot_areas
        )
        .groupBy("batch_id")
        .agg(
            *(F.sum(f"{kind}_rows").alias(f"{kind}_rows") for kind in _CHANGE_TYPES),
            F.expr("sum(coalesce(count, 0) - mentioned_keys) AS absent_keys"),
        )
    )


def revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every population revision with its size and the release that introduced it."""
    return decimals_to_doubles(
        list_revisions(read_table(spark, data_dir, POPULATION.history))
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much first-published labour values were revised, by metric and year."""
    return summarize_revisions(read_table(spark, data_dir, LABOUR.history))


def vintage_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pair of population and unemployment rate that was current at the same time."""
    return decimals_to_doubles(align_vintages(*read_histories(spark, data_dir)))


def release_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what each loaded labour release would add, revise or omit if it were published."""
    records_df = conform_unhashed(read_table(spark, data_dir, SOURCE_ROWS), LABOUR)
    return preview_releases(records_df, read_table(spark, data_dir, LABOUR.history))
