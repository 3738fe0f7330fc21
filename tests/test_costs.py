"""Test the shuffle volume and memory usage of the jobs. All test data is synthetic."""

import re
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revisory import tables
from revisory.operators.placement import split_by_bloom_filter
from revisory.plans.landing import acquire
from revisory.plans.load import breakdowns, conform, gates, lineage, processing
from revisory.plans.marts import refresh
from revisory.plans.studies import revisions
from revisory.settings import HOT_KEY_ROWS
from revisory.sources import files
from revisory.sources.data_folder import create_scratch_warehouse
from revisory.streaming import replay, trackers
from tests import builders as make
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    executed_plans,
    to_sorted_tuples,
)

AREA_YEAR_KEYS = [
    (area_id, year) for area_id in range(60) for year in range(2005, 2025)
]
NUM_RELEASES = 6
# Size of the record hashes alone for all released rows of both datasets. Used as a shuffle budget.
HASH_BYTES = 64 * 2 * NUM_RELEASES * len(AREA_YEAR_KEYS)


@pytest.fixture(scope="module")
def republished(tmp_path_factory) -> str:
    """Write both history tables, plus releases that republish every row and revise only 2024."""
    metric = "Unemployment rate"
    control_rows = []
    raw_rows = []
    observations = [
        (area_id, year, 6 if year == 2024 else 5) for area_id, year in AREA_YEAR_KEYS
    ]
    records_by_table = {
        make.PEOPLE: [
            make.make_population_record(*observation) for observation in observations
        ],
        make.WORK: [
            make.make_labour_record(area_id, year, metric, value)
            for area_id, year, value in observations
        ],
    }
    for day in range(1, NUM_RELEASES + 1):
        for table_id, records in records_by_table.items():
            released_at = f"2025-01-0{day}T00:00:00+00:00"
            control_rows.append(
                make.make_control_row(day, len(records), released_at, table_id=table_id)
            )
            raw_rows += make.make_raw_rows(control_rows[-1], records)
    return make.write_data_dir(
        tmp_path_factory.mktemp("republished"),
        batch_control=control_rows,
        source_rows=raw_rows,
        population_history=[make.version(*key, 5) for key in AREA_YEAR_KEYS],
        labour_history=[make.version(*key, 5, metric) for key in AREA_YEAR_KEYS],
    )


@pytest.fixture
def shuffled(spark, configure) -> Callable[[], int]:
    """Disable auto-broadcast joins and return a callable giving bytes shuffled since test start."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_context = spark._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline_bytes = get_shuffle_write_bytes()
    return lambda: get_shuffle_write_bytes() - baseline_bytes


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = spark.range(2_000).select(F.nullif("id", F.lit(0)).alias("key"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("key % 10 = 0"), ["key"]
    )
    assert to_sorted_tuples(candidates_df.union(unmatched_df)) == to_sorted_tuples(df)
    assert unmatched_df.filter("key % 10 = 0").isEmpty() and candidates_df.count() < 210


def test_weekly_loads_stay_within_shuffle_budget(spark, republished, shuffled):
    statuses_df = replay.stream_process_batches(spark, republished)
    assert (
        to_sorted_tuples(statuses_df, "status") == [("PUBLISHED",)] * 2 * NUM_RELEASES
    )
    assert shuffled() < HASH_BYTES


def test_restarted_load_stays_within_shuffle_budget(spark, republished, shuffled):
    attempts_df = processing.process_restart_after_failure(spark, republished)
    assert to_sorted_tuples(attempts_df, "attempt", "labour_versions") == [
        (1, 1200),
        (2, 2400),
        (3, 2400),
    ]
    assert shuffled() < 2 * HASH_BYTES


def test_distinct_key_count_is_exact_without_shuffling_every_key(spark, shuffled):
    years = [*range(1, 3001), 63, 64, 2020]
    rows = make.make_raw_rows(
        make.make_control_row(1, 0, None),
        (make.make_population_record(1, year, 5) for year in years),
    )
    raw_df = make.make_dataframe(spark, tables.SOURCE_ROWS, rows)
    counts_df = gates.compute_load_counts(raw_df, conform.conform_all(raw_df))
    assert to_sorted_tuples(
        counts_df, "valid_record_count", "distinct_business_keys"
    ) == [(3003, 3000)]
    assert shuffled() < 3 * len(years)


def test_lineage_stays_within_twice_the_shuffle_budget(spark, republished, shuffled):
    lineage_df = lineage.figure_lineage(spark, republished)
    assert_same_rows(lineage_df, run_reference_sql("figure_lineage", republished))
    assert shuffled() < 2 * HASH_BYTES


def test_lineage_matches_reference_with_hot_keys(spark, republished, configure):
    configure(HOT_KEY_ROWS, NUM_RELEASES - 1)
    lineage_df = lineage.figure_lineage(spark, republished)
    assert_same_rows(lineage_df, run_reference_sql("figure_lineage", republished))


def test_subsequent_runs_do_not_reshuffle_history_tables(spark, republished, shuffled):
    processing.process_second_run(spark, republished).collect()
    assert shuffled() < HASH_BYTES


def test_upsert_does_not_shuffle_unchanged_rows(spark, shuffled):
    table = tables.DATASET_CATALOG
    warehouse = create_scratch_warehouse(spark, "")
    initial_rows = [
        {"table_id": make.sha256(str(number)), "title": "old"}
        for number in range(3_000)
    ]
    for rows in (initial_rows, [initial_rows[7] | {"title": "new"}]):
        with warehouse.changes() as changes:
            changes.upsert(table, make.make_dataframe(spark, table, rows))
    assert (
        to_sorted_tuples(warehouse.read(table), "title")
        == [("new",)] + [("old",)] * 2_999
    )
    assert shuffled() < len(initial_rows)


@pytest.mark.parametrize(("count", "size"), [(6_000, 1), (64, 500_000)])
def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch, count, size):
    def is_small_batch(contents: pa.Array) -> pa.Array:
        return pa.repeat(
            len(contents) <= 500 and contents.nbytes < 4_000_000, len(contents)
        )

    batch_check_udf = F.arrow_udf(is_small_batch, "boolean")
    monkeypatch.setattr(
        files, "write_file", lambda _folder, _path, content: batch_check_udf(content)
    )
    files_df = spark.range(count).selectExpr(
        "string(id) path", f"rpad(id, {size}, 'x') content"
    )
    assert files.write_files(files_df, files.open_folder(spark, tmp_path)) == count
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_breakdown_rows_are_sorted_in_partitions_of_bounded_size(
    spark, republished, configure
):
    configure("spark.revisory.taskRows", len(AREA_YEAR_KEYS) // 2)
    with executed_plans(spark) as plans:
        history_df = breakdowns.population_breakdown_history(spark, republished)
    assert_same_rows(
        history_df, run_reference_sql("population_breakdown_history", republished)
    )
    partition_counts = re.findall(
        r"\) Exchange\nInput .*gender.*\nArguments: .*, (\d+)\), ", "".join(plans)
    )
    assert set(partition_counts) == {str(2 * NUM_RELEASES)}


def test_panel_refresh_stays_within_shuffle_budget(spark, republished, shuffled):
    changes_df = refresh.panel_incremental_refresh(spark, republished)
    assert to_sorted_tuples(changes_df, "change_type") == [("UPDATE",)] * len(
        AREA_YEAR_KEYS
    )
    assert shuffled() < HASH_BYTES


def test_landing_task_uses_one_python_worker(spark, tmp_path):
    archives = [
        make.make_download(
            1, make.make_release_archive(make.make_population_record(1, 2020, 5))
        )
    ]
    inputs = acquire._load_inputs(
        spark, make.write_data_dir(tmp_path, source_archives=archives)
    )
    with executed_plans(spark) as plans:
        assert to_sorted_tuples(acquire.acquire(*inputs), "outcome") == [("CREATED",)]
    plan_trees = (re.split(r"== Initial Plan ==|\n\n", plan)[0] for plan in plans)
    assert max(tree.count("ArrowEvalPython") for tree in plan_trees) == 1


def test_impact_report_stays_within_shuffle_budget(spark, republished, shuffled):
    impact_df = refresh.outlook_release_impact(spark, republished)
    assert (
        to_sorted_tuples(impact_df, "growth_pct_before", "growth_pct_after")
        == [(0.0, 20.0)] * 60
    )
    assert shuffled() < HASH_BYTES


def test_load_progress_uses_hash_aggregation_and_retains_state_across_streams(spark):
    warehouse = create_scratch_warehouse(spark, "")
    feeds = [
        replay.Feed(spark, table)
        for table in (tables.SOURCE_ROWS, tables.BATCH_CONTROL)
    ]
    first_batch, second_batch = (
        make.make_control_row(count, count, None) for count in (1, 2)
    )
    with executed_plans(spark) as plans:
        for loaded_batch, control_row in (
            (first_batch, second_batch),
            (second_batch, first_batch),
        ):
            feed_updates = zip(
                feeds, (make.make_raw_rows(loaded_batch, [[]]), [control_row])
            )
            streams = (
                feed.append(make.make_dataframe(spark, feed.table, rows))
                for feed, rows in feed_updates
            )
            trackers.track_loads(*streams, warehouse).awaitTermination()
    actual = to_sorted_tuples(
        trackers.get_unpublished_loads(warehouse),
        "expected_record_count",
        "loaded_rows",
        "state",
    )
    assert actual == [(1, 1, "COMPLETE"), (2, 1, "INCOMPLETE")]
    count_nodes = [
        node for node in "".join(plans).split("\n\n") if "partial_count(" in node
    ]
    assert count_nodes and all(
        re.match(r"\s*\(\d+\) HashAggregate", node) for node in count_nodes
    )


def test_change_feed_stays_within_shuffle_budget(spark, republished, shuffled):
    change_feed_df = processing.history_change_feed(spark, republished)
    assert_same_rows(
        change_feed_df, run_reference_sql("history_change_feed", republished)
    )
    assert shuffled() < HASH_BYTES


def test_preview_stays_within_half_the_shuffle_budget(spark, republished, shuffled):
    preview_df = revisions.release_change_preview(spark, republished)
    assert_same_rows(
        preview_df, run_reference_sql("release_change_preview", republished)
    )
    assert shuffled() < HASH_BYTES / 2


def test_preview_matches_reference_with_hot_keys(spark, messy_dir, configure):
    configure(HOT_KEY_ROWS, 3)
    preview_df = revisions.release_change_preview(spark, messy_dir)
    assert_same_rows(preview_df, run_reference_sql("release_change_preview", messy_dir))


def test_load_stays_within_shuffle_budget(spark, republished, shuffled):
    statuses_df = processing.process_new_batches(spark, republished)
    assert_same_rows(statuses_df, run_reference_sql("process_new_batches", republished))
    assert shuffled() < HASH_BYTES


def test_record_outcomes_stays_within_shuffle_budget(spark, republished, shuffled):
    outcomes = to_sorted_tuples(
        processing.record_outcomes(spark, republished), "published_records"
    )
    assert outcomes == [(0,)] * 2 * (NUM_RELEASES - 1) + [(len(AREA_YEAR_KEYS),)] * 2
    assert shuffled() < HASH_BYTES
