import pytest
from pyspark.errors import StreamingQueryException

from revisory import tables
from revisory.datasets import POPULATION
from revisory.plans.load.processing import VERDICT_COLUMNS
from revisory.plans.load.run import runs
from revisory.sources.data_folder import create_scratch_warehouse
from revisory.sources.folder import Folder
from revisory.sources.warehouse import Warehouse, veto
from revisory.streaming import loading, replay, trackers
from revisory.streaming.increments import stream_table
from tests import sequential
from tests.builders import (
    at,
    batch_id,
    make_control_row,
    make_dataframe,
    make_population_record,
    make_raw_rows,
    write_data_dir,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    executed_plans,
    read_table_rows,
    to_sorted_tuples,
)


def test_marker_ingest_loads_each_marker_exactly_once(spark, data_dir):
    expected = sequential.build_control_rows(sequential.read_landing_files(data_dir))
    columns = tables.BATCH_CONTROL.columns[:-1]
    actual = replay.stream_marker_ingest(spark, data_dir)
    assert to_sorted_tuples(actual, *columns) == to_sorted_tuples(expected, *columns)


def test_weekly_decisions_match_sequential_reference(spark, data_dir):
    expected = {}
    for decision in sequential.compute_weekly_decisions(data_dir):
        attempts = expected.get(decision["batch_id"], {}).get("attempts", 0) + 1
        selected_fields = {
            name: decision[name] for name in (*VERDICT_COLUMNS, "run_week")
        }
        expected[decision["batch_id"]] = selected_fields | {"attempts": attempts}
    assert_same_rows(replay.stream_process_batches(spark, data_dir), expected.values())


def test_history_merge_matches_reference_across_runs_and_failure(spark, messy_dir):
    conformed_rows = (
        run_reference_sql("population_conform", messy_dir)
        .drop_columns("source_row_number")
        .to_pylist()
    )
    releases = [
        row | {"source_release_ts": decision["source_release_ts"]}
        for decision in sequential.compute_weekly_decisions(messy_dir)
        for row in conformed_rows
        if decision["status"] == "PUBLISHED" and row["batch_id"] == decision["batch_id"]
    ]
    history = read_table_rows(messy_dir, "population_history")
    expected = sequential.apply_releases(history, releases, POPULATION.key)
    assert_same_rows(replay.stream_history_merge(spark, messy_dir), expected)


def test_late_releases_match_sequential_reference(spark, messy_dir):
    columns = ("run_week", "batch_id", "table_id", "source_release_ts", "mark")
    expected = [
        (
            *(decision[name] for name in columns),
            int(decision["mark"].timestamp())
            - int(decision["source_release_ts"].timestamp()),
        )
        for decision in sequential.compute_weekly_decisions(messy_dir)
        if decision["status_reason"] == "OUT_OF_ORDER_SOURCE_RELEASE"
    ]
    assert expected and to_sorted_tuples(
        replay.stream_late_releases(spark, messy_dir)
    ) == sorted(expected)


def test_backlog_resumes_week_by_week_after_partial_failure(spark, tmp_path):
    newer = make_control_row("newer", 1, "2026-01-02")
    older = make_control_row(
        "older", 1, "2026-01-01", source_loaded_at=at("2026-01-12")
    )
    incomplete = make_control_row("short", 7, "2026-01-02")
    rows = [
        *make_raw_rows(newer, [make_population_record(1, 2019, 2)]),
        *make_raw_rows(older, [make_population_record(1, 2019, 1)]),
    ]
    data_dir = write_data_dir(tmp_path, source_rows=rows)
    warehouse = create_scratch_warehouse(
        spark, data_dir, tables.DATASET_CATALOG, tables.SOURCE_ROWS
    )
    control_stream = replay.Feed(spark, tables.BATCH_CONTROL).append(
        make_dataframe(spark, tables.BATCH_CONTROL, [older, newer, incomplete])
    )

    def veto_second_run(changes) -> None:
        if changes.before.version(tables.BATCH_LEDGER):
            veto(changes)

    failing_warehouse = Warehouse(spark, warehouse.root, veto_second_run)
    with pytest.raises(StreamingQueryException, match="Vetoed"):
        loading.process_deliveries(control_stream, failing_warehouse).awaitTermination()
    loading.process_deliveries(control_stream, warehouse).awaitTermination()

    assert to_sorted_tuples(
        warehouse.read(tables.BATCH_DECISION_LOG), "status_reason", "batch_id"
    ) == [
        ("OUT_OF_ORDER_SOURCE_RELEASE", batch_id("older")),
        ("SOURCE_RECORD_COUNT_MISMATCH", batch_id("short")),
        (None, batch_id("newer")),
    ]
    assert to_sorted_tuples(warehouse.read(POPULATION.history), "population") == [(2,)]

    run_count = runs(warehouse.read(tables.RUN_LOG)).count()
    loading.process_deliveries(control_stream, warehouse).awaitTermination()
    assert runs(warehouse.read(tables.RUN_LOG)).count() == run_count


def test_micro_batch_retry_is_idempotent_after_crash_before_checkpoint(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    row = make_control_row("a", 1, None)
    control_df = make_dataframe(
        spark, tables.BATCH_CONTROL, [row, row, row | {"source_last_modified_utc": ""}]
    )
    control_stream = replay.Feed(spark, tables.BATCH_CONTROL).append(control_df)

    def publish_then_fail(changes) -> None:
        Warehouse.publish(warehouse, changes)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(warehouse, "publish", publish_then_fail)
        trackers.track_deliveries(control_stream, warehouse).awaitTermination()
    trackers.track_deliveries(control_stream, warehouse).awaitTermination()

    register_df = warehouse.read(tables.DELIVERY_REGISTER)
    assert to_sorted_tuples(register_df, "deliveries", "distinct_messages") == [(3, 2)]


def test_stream_table_reads_only_published_rows(spark, tmp_path):
    row = make_control_row("a", 1, None)
    data_dir = write_data_dir(tmp_path, batch_control=[row])
    warehouse = create_scratch_warehouse(spark, data_dir, tables.BATCH_CONTROL)
    redelivery_df = make_dataframe(
        spark, tables.BATCH_CONTROL, [row | {"source_loaded_at": at("2026-02-01")}]
    )

    def refresh_register() -> list[tuple]:
        control_stream = stream_table(warehouse, tables.BATCH_CONTROL)
        trackers.track_deliveries(control_stream, warehouse).awaitTermination()
        return to_sorted_tuples(
            warehouse.read(tables.DELIVERY_REGISTER), "deliveries", "last_loaded_at"
        )

    warehouse.begin().append(tables.BATCH_CONTROL, redelivery_df)
    assert refresh_register() == [(1, row["source_loaded_at"])]
    warehouse.append(tables.BATCH_CONTROL, redelivery_df)
    assert refresh_register() == refresh_register() == [(2, at("2026-02-01"))]


def test_idle_watcher_writes_nothing_and_skips_ingested_folders(spark, tmp_path):
    class ShallowListingFolder(Folder):
        def entries(self, path="", recursive=False):
            assert not recursive and "/" not in path, f"{path} was listed whole"
            return super().entries(path)

    warehouse = Warehouse(spark, tmp_path / "warehouse")
    landing = Folder(f"{tmp_path}/landing")
    landing.write_once(
        "raw/v2/table/batch_id=1/_READY.csv", [b"header\n" + b",".join([b"x"] * 11)]
    )
    loading.watch_landing(warehouse, landing).awaitTermination()
    assert warehouse.read(tables.BATCH_CONTROL).count() == 1

    with executed_plans(spark) as plans:
        loading.watch_landing(
            warehouse, ShallowListingFolder(landing.uri)
        ).awaitTermination()

    assert plans and not any("InsertInto" in plan for plan in plans)
