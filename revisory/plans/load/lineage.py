"""Trace the lineage of published figures back to their source archives and raw records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.datasets import BUSINESS_KEY, DATASETS, HISTORIES, Dataset
from revisory.operators.ordering import max_row_per_key
from revisory.operators.placement import BUCKET_COLUMN
from revisory.operators.skew import find_hot_keys, salted_join
from revisory.operators.versions import (
    RELEASE_ORDER,
    pack_hash,
    union_stored_and_released,
    unpack_hash,
)
from revisory.plans.load.conform import conform_unhashed, union_facts
from revisory.plans.load.processing import GATE_INPUTS
from revisory.plans.load.run import LoadRun
from revisory.session import run_concurrently, materialize
from revisory.sources.data_folder import create_scratch_warehouse
from revisory.tables import BATCH_LEDGER, SOURCE_ROWS


def build_lineage(
    history: DataFrame, releases: DataFrame, ledger: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return each current version with its source archive, raw record and matching releases.

    ``releases`` contains conformed rows from published batches; keys are unique within a batch.
    """
    figure_key = [*dataset.key, "record_hash"]
    current = history.filter("is_current").select(*figure_key, "batch_id")
    figure_window = Window.partitionBy(BUCKET_COLUMN, *figure_key)
    batch_window = Window.partitionBy(BUCKET_COLUMN, *figure_key, "batch_id")
    source_columns = ("source_file", "source_row_number", "raw_value")
    release_sort_key = F.when(~F.col("is_stored"), F.struct(*RELEASE_ORDER))
    lineage = (
        union_stored_and_released(
            current, _compact_release_rows(releases, current, dataset.key), dataset.key
        )
        .withColumns(
            {name: F.first(name, True).over(batch_window) for name in source_columns}
        )
        .select(
            *(*figure_key, "batch_id", "is_stored", *source_columns),
            F.coalesce(F.sum("releases").over(figure_window), F.lit(0)).alias(
                "matching_releases"
            ),
            F.max(release_sort_key).over(figure_window).alias("last_seen"),
        )
        .filter("is_stored")
        .selectExpr(
            *(*figure_key, "batch_id", *source_columns, "matching_releases"),
            "last_seen.batch_id AS last_seen_batch_id",
            "last_seen.source_release_ts AS last_seen_release_ts",
        )
    )
    archives = ledger.select("batch_id", "source_url", "source_archive_sha256")
    hot_keys = find_hot_keys(current, ["batch_id"])
    return unpack_hash(
        salted_join(pack_hash(lineage), archives, ["batch_id"], "left", hot_keys)
    )


def _compact_release_rows(
    releases: DataFrame, current: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return release rows with a ``releases`` column counting the rows each one represents.

    To avoid task skew, hot keys are pre-aggregated to the latest row per key and content.
    Rows from the same batch as the key's current version are left unaggregated.
    """
    weighted = releases.withColumn("releases", F.lit(1))
    if not (hot_keys := find_hot_keys(releases, key)):
        return weighted
    content_column = (
        "record_text" if "record_text" in releases.columns else "record_hash"
    )
    join_keys = [*key, "batch_id"]
    hot_rows = weighted.filter(hot_keys.matches())
    hot_versions = current.filter(hot_keys.matches())
    matched, unmatched = (
        hot_rows.join(hot_versions, join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    release_count = F.count("*").alias("releases")
    aggregated = max_row_per_key(
        unmatched, [*key, content_column], RELEASE_ORDER, release_count
    )
    unaggregated = weighted.filter(~hot_keys.matches()).unionByName(matched)
    return unaggregated.unionByName(aggregated, allowMissingColumns=True)


def figure_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load and return each current figure's archive, raw record and last matching release."""
    warehouse = create_scratch_warehouse(spark, data_dir, *GATE_INPUTS, *HISTORIES)
    with warehouse.changes() as txn:
        run = LoadRun(txn, DATASETS)
        run_concurrently(spark, run.merge_histories, run.settle_ledger)

    def build_dataset_lineage(dataset: Dataset) -> DataFrame:
        source_columns = ("source_file", f"{dataset.measure.cell} AS raw_value")
        figures = conform_unhashed(
            warehouse.read(SOURCE_ROWS), dataset, *source_columns
        )
        unused_columns = ("cma_name", "province_name", "unit", dataset.measure.column)
        releases = materialize(
            run.released(figures).drop(*unused_columns), compression="zstd"
        )
        history = warehouse.read(dataset.history)
        return build_lineage(history, releases, warehouse.read(BATCH_LEDGER), dataset)

    return union_facts(
        {dataset: build_dataset_lineage(dataset) for dataset in DATASETS}
    ).select(
        *(
            "fact",
            *BUSINESS_KEY,
            "batch_id",
            "record_hash",
            "source_url",
            "source_archive_sha256",
        ),
        *("source_file", "source_row_number", "raw_value"),
        *("matching_releases", "last_seen_batch_id", "last_seen_release_ts"),
    )
