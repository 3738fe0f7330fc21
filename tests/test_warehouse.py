import pytest

from revisory.sources.warehouse import ConcurrentChangeError, Vetoed, Warehouse, veto
from revisory.tables import Table
from tests.builders import make_dataframe
from tests.support import to_sorted_tuples

STOCK = Table("stock", {"item": "string", "amount": "int"}, key=("item",))
STOCK_MOVEMENTS = Table("moves", {"item": "string", "amount": "int"})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def rows(spark):
    def make_stock_df(**amounts: int | None):
        return make_dataframe(
            spark, STOCK, (dict(zip(STOCK.columns, pair)) for pair in amounts.items())
        )

    return make_stock_df


def test_multi_table_changes_are_published_atomically(warehouse, rows):
    with warehouse.changes() as changes:
        changes.upsert(STOCK, rows(a=1, b=2))
        changes.append(STOCK_MOVEMENTS, rows(a=1))
        assert (
            warehouse.read(STOCK).isEmpty()
            and warehouse.read(STOCK_MOVEMENTS).isEmpty()
        )
    previous_snapshot = warehouse.snapshot()
    with warehouse.changes() as changes:
        changes.upsert(STOCK, rows(b=None, c=3))
        changes.append(STOCK_MOVEMENTS, rows(a=1))

    assert to_sorted_tuples(warehouse.read(STOCK)) == [("a", 1), ("b", None), ("c", 3)]
    assert to_sorted_tuples(warehouse.read(STOCK_MOVEMENTS)) == [("a", 1), ("a", 1)]
    assert to_sorted_tuples(previous_snapshot.read(STOCK)) == [("a", 1), ("b", 2)]


def test_failed_or_vetoed_job_publishes_nothing(spark, warehouse, rows):
    with pytest.raises(ZeroDivisionError), warehouse.changes() as changes:
        changes.upsert(STOCK, rows(a=1))
        raise ZeroDivisionError
    with pytest.raises(Vetoed), Warehouse(
        spark, warehouse.root, veto
    ).changes() as changes:
        changes.upsert(STOCK, rows(a=1))
    assert warehouse.read(STOCK).isEmpty()


def test_concurrent_writer_is_rejected(warehouse, rows):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.upsert(STOCK, rows(a=0))
    second_txn.append(STOCK_MOVEMENTS, rows(a=1))

    warehouse.publish(first_txn)
    with pytest.raises(ConcurrentChangeError):
        warehouse.publish(second_txn)

    assert (
        to_sorted_tuples(warehouse.read(STOCK)) == [("a", 0)]
        and warehouse.read(STOCK_MOVEMENTS).isEmpty()
    )


def test_repeated_upserts_leave_one_manifest_and_plain_parquet_table(warehouse, rows):
    for i in range(3):
        with warehouse.changes() as changes:
            changes.upsert(STOCK, rows(**{"always": i, f"only {i}": i}))

    (folder,) = warehouse.snapshot().folders(STOCK)
    expected = [("always", 2), *((f"only {i}", i) for i in range(3))]
    assert to_sorted_tuples(warehouse.spark.read.parquet(folder)) == expected
    files = [entry.path for entry in warehouse.folder.entries() if entry.is_file]
    assert files == ["published.json"]


def test_adopted_data_is_read_in_place_and_not_modified(
    spark, warehouse, rows, tmp_path
):
    rows(a=1, b=2).write.parquet(path := str(tmp_path / "existing"))
    warehouse.adopt({STOCK: [path]})
    with warehouse.changes() as changes:
        changes.upsert(STOCK, rows(a=5))

    assert to_sorted_tuples(warehouse.read(STOCK)) == [("a", 5), ("b", 2)]
    assert to_sorted_tuples(spark.read.parquet(path)) == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="has content"):
        warehouse.adopt({STOCK: [path]})
