"""Helpers for comparing results and accessing the test tables."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from revisory import statements
from revisory.settings import Setting

type Rows = DataFrame | pa.Table | Iterable[dict]


@contextmanager
def configured(
    spark: SparkSession, setting: Setting | str, value: object
) -> Iterator[None]:
    key = setting.key if isinstance(setting, Setting) else setting
    original = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action in the block, including writes.

    The yielded list is populated when the block exits.
    """

    def get_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    plans, prior_executions = [], get_executions()
    yield plans
    plans += (
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id not in prior_executions
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def connect_duckdb(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`, applying any overrides."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem not in overrides:
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).to_view(path.stem)
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def run_reference_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    with connect_duckdb(data_dir, **overrides) as connection:
        return connection.sql(statements.compose_query(name)).to_arrow_table()


def as_dicts(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_sorted_tuples(rows: Rows, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as tuples, sorted with nulls last."""
    projected = (tuple(row[name] for name in columns or row) for row in as_dicts(rows))
    return sorted(projected, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding error."""

    def sort_rows(rows: Rows) -> list[dict]:
        def sort_key(row: dict) -> list:
            values = (
                round(v, 6) if isinstance(v, float) else v
                for _, v in sorted(row.items())
            )
            return [(value is None, value) for value in values]

        return sorted(as_dicts(rows), key=sort_key)

    def is_close(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            row.keys() == expected_row.keys()
        ), f"Columns {list(row)} should be {list(expected_row)}"
        mismatches = {
            name: expected_row[name]
            for name in row
            if not is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"Expected {mismatches} in {row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"
