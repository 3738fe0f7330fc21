"""Tests for the physical plan properties that determine job performance at scale."""

import re

from revisory import tables
from revisory.datasets import POPULATION
from revisory.operators.versions import build_versions
from revisory.plans.landing import acquire
from revisory.plans.load import conform, control
from revisory.plans.marts import outlook, panel, reports
from revisory.plans.monitoring import profiles
from revisory.plans.studies import revisions
from revisory.session import materialize
from revisory.settings import HOT_KEY_ROWS
from revisory.sources.data_folder import read_table
from revisory.streaming import trackers
from tests.builders import make_dataframe, version
from tests.support import assert_same_rows, run_reference_sql, executed_plans


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{name}", plan, re.MULTILINE))


def test_conform_pushes_down_filters_and_prunes_columns(spark, stored_dir, capsys):
    plan = get_query_plan(conform.population_conform(spark, stored_dir), capsys)
    assert "StringStartsWith(c03,2021S0503)" in plan and "EqualTo(c05,All ages)" in plan
    assert (
        re.findall(r"c\d\d", re.search("ReadSchema: .*", plan)[0]) == POPULATION.cells
    )
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Python") == 0


def test_panel_with_baseline_avoids_joins_and_pivots_with_hash_aggregate(
    spark, stored_dir, capsys
):
    plan = get_query_plan(
        outlook.with_baseline(panel.read_panel(spark, stored_dir)), capsys
    )
    assert [count_plan_nodes(plan, name) for name in ("Scan", "Exchange", "Join")] == [
        2,
        3,
        0,
    ]
    pivot_nodes = [
        node for node in plan.split("\n\n") if "max(CASE WHEN (metric_name" in node
    ]
    assert pivot_nodes and all(
        re.match(r"\s*\(\d+\) HashAggregate", node) for node in pivot_nodes
    )
    assert plan.count("EqualTo(is_current,true)") == 2


def test_build_versions_uses_single_shuffle(spark, stored_dir, capsys):
    releases_df = read_table(spark, stored_dir, POPULATION.history).drop(
        "valid_from_ts", "valid_to_ts", "is_current"
    )
    plan = get_query_plan(build_versions(releases_df, POPULATION.key), capsys)
    assert count_plan_nodes(plan, "Exchange") == count_plan_nodes(plan, "Sort") == 1


def test_redeliveries_are_deduplicated_with_partial_aggregation(
    spark, stored_dir, capsys
):
    plan = get_query_plan(control.control_parse(spark, stored_dir), capsys)
    assert "partial_max" in plan and count_plan_nodes(plan, "Window") == 0


def test_top_n_queries_apply_limit_per_partition(spark, stored_dir, capsys):
    assert "TakeOrderedAndProject" in get_query_plan(
        reports.largest_areas(spark, stored_dir), capsys
    )
    assert "100, Partial" in get_query_plan(
        profiles.value_profile(spark, stored_dir), capsys
    )


def test_duplicate_keys_above_size_threshold_are_not_broadcast(
    spark, messy_dir, capsys, monkeypatch
):
    monkeypatch.setattr(conform, "_BROADCAST_BYTES", 0)
    duplicates_df = conform.duplicate_business_keys(spark, messy_dir)
    assert count_plan_nodes(get_query_plan(duplicates_df, capsys), "Join") == 0
    assert_same_rows(
        duplicates_df, run_reference_sql("duplicate_business_keys", messy_dir)
    )


def test_semi_join_on_affected_keys_runs_before_aggregation(
    spark, stored_dir, capsys, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_dfs = panel.read_current_facts(spark, stored_dir)
    message_dfs = [
        materialize(make_dataframe(spark, tables.DELIVERY_MESSAGES, []))
        for _ in range(2)
    ]
    for df, aggregate in (
        (
            panel.build_panel(*fact_dfs, areas=fact_dfs[0].select("cma_dguid")),
            "partial_max",
        ),
        (trackers.build_register_rows(*message_dfs), "partial_sum"),
    ):
        df.explain()
        downstream_plan, _, upstream_plan = capsys.readouterr().out.rpartition(
            aggregate
        )
        assert "LeftSemi" in upstream_plan and "LeftSemi" not in downstream_plan


def test_distinct_values_of_hot_key_are_not_broadcast(spark, configure):
    configure(HOT_KEY_ROWS, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    history = [version(1, 2020, n, start=f"{1900 + n}-01-01") for n in range(50)]
    with executed_plans(spark) as plans:
        rows = revisions.list_revisions(
            make_dataframe(spark, POPULATION.history, history)
        ).collect()
    assert len(rows) == 49
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", "".join(plans))
    assert all("[_slice" in broadcast for broadcast in broadcasts)


def test_landing_does_not_shuffle_archive_content(spark, messy_dir):
    inputs = acquire._load_inputs(spark, messy_dir)
    with executed_plans(spark) as plans:
        acquire.acquire(*inputs).collect()
    shuffle_inputs = re.findall(r"Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any(
        "content" in columns for columns in shuffle_inputs
    )
