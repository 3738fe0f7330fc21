"""Single-writer Parquet tables with atomic multi-table commits.

A job stages its output in its own folders, ``<root>/<table>/run=<run_id>/``. They are invisible to
readers until the commit replaces ``<root>/published.json``, the manifest that lists each table's
folders. A failed job therefore needs no rollback. An append-only table consists of all its
published folders, and any other table of the latest one.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.operators.placement import split_by_bloom_filter
from revisory.session import materialize, qualify_path
from revisory.sources.files import open_folder
from revisory.tables import Table

_RECORD = "published.json"
_NEXT_RECORD = "published.next.json"
_RUN_PREFIX = "run="
# Hex hashes make up the bulk of most tables. Zstd halves their size, whereas Snappy does not.
_COMPRESSION = "zstd"
_EMPTY_TABLE_STATE = {"version": 0, "folders": []}


class ConcurrentChangeError(RuntimeError):
    """Another job committed after this transaction began. None of its writes were published."""


class Vetoed(RuntimeError):
    """An audit rejected a job's staged changes. None of them were published."""


@dataclass(frozen=True)
class Run:
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


class Snapshot:
    """A point-in-time view of all tables."""

    def __init__(self, spark: SparkSession, manifest: Mapping[str, dict]):
        self.spark = spark
        self.record = manifest

    def folders(self, table: Table) -> list[str]:
        return self.record.get(table.name, _EMPTY_TABLE_STATE)["folders"]

    def runs(self, table: Table) -> set[str]:
        """Return the run IDs of the table's folders. Folders registered by ``adopt`` have none."""
        return set(filter(None, map(_parse_run_id, self.folders(table))))

    def version(self, table: Table) -> int:
        """Return the number of commits to the table."""
        return self.record.get(table.name, _EMPTY_TABLE_STATE)["version"]

    def built_from(self, table: Table) -> dict[str, int]:
        """Return the version of each source table that a derived table was built from."""
        return self.record.get(table.name, {}).get("built_from", {})

    def is_fresh(self, table: Table, sources: Collection[Table]) -> bool:
        """Return whether a derived table was built from the current version of all its sources."""
        return self.built_from(table) == {
            source.name: self.version(source) for source in sources
        }

    def read(self, table: Table, skip: Collection[str] = ()) -> DataFrame:
        """Read the table, excluding folders written by the runs in ``skip``.

        A history table combines closed versions from all folders with current ones from the latest.
        """
        folders = [
            folder
            for folder in self.folders(table)
            if _parse_run_id(folder) not in skip
        ]
        if not table.is_history or len(folders) < 2:
            return self._scan(table, folders)
        # A literal flag lets the optimizer prune the closed branch from queries for current rows.
        closed_df = self._scan(table, folders).filter("NOT is_current")
        current_df = self._scan(table, folders[-1:]).filter("is_current")
        return current_df.union(closed_df.withColumn("is_current", F.lit(False)))

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        def get_base_path(folder: str) -> str:
            return (
                folder.rpartition("/")[0]
                if table.partition and _parse_run_id(folder)
                else ""
            )

        def read_paths(base_path: str, paths: Iterable[str]) -> DataFrame:
            reader = self.spark.read.schema(table.schema)
            df = (
                reader.option("basePath", base_path) if base_path else reader
            ).parquet(*paths)
            return df.selectExpr(*table.stored_types)

        if not folders:
            return read_paths("", []).limit(0)
        return reduce(
            DataFrame.union, starmap(read_paths, groupby(folders, get_base_path))
        )


class Changes:
    """A job's staged writes. ``before`` is the starting snapshot and excludes those writes.

    Each write returns its rows as stored, including any columns outside the table schema.
    """

    def __init__(self, root: str, snapshot: Snapshot, run: Run):
        self.spark = snapshot.spark
        self.before = snapshot
        self.run_id = run.run_id
        self.started_at = run.started_at
        self.staged: dict[Table, dict] = {}
        self._root = root

    def append(
        self, table: Table, df: DataFrame, still_current: DataFrame | None = None
    ) -> DataFrame:
        """Append rows to a log table, or newly closed and all current versions to a history table.

        Versions passed as ``still_current`` skip the sort needed to partition by ``is_current``.
        """
        if table.key and not table.is_history:
            raise ValueError(f"{table.name} has a key; upsert into it")
        return self._stage(
            table, df, self.before.folders(table), still_current=still_current
        )

    def replace(
        self, table: Table, df: DataFrame, sources: Collection[Table] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``. ``sources`` are the tables it was derived from."""
        return self._stage(table, df, [], sources)

    def upsert(
        self, table: Table, df: DataFrame, sources: Collection[Table] = ()
    ) -> DataFrame:
        """Upsert ``df`` by key, rewriting the whole table.

        Only existing rows that pass a Bloom filter are joined to ``df``. The rest are not shuffled.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key; append to it")
        if not self.before.version(table):
            return self.replace(table, df, sources)
        df = materialize(_cast_to_table_schema(table, df), self.spark, _COMPRESSION)
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.before.read(table), df, table.key
        )
        retained_df = unmatched_df.unionByName(
            candidates_df.join(df, list(table.key), "left_anti")
        )
        self.replace(
            table, retained_df.unionByName(df.selectExpr(*table.stored_types)), sources
        )
        return df

    def _stage(
        self,
        table: Table,
        df: DataFrame,
        retained_folders: list[str],
        sources: Collection[Table] = (),
        still_current: DataFrame | None = None,
    ) -> DataFrame:
        folder = f"{self._root}/{table.name}/{_RUN_PREFIX}{self.run_id}"
        df = _cast_to_table_schema(table, df)
        if table.clustered_by:
            df = df.sortWithinPartitions(table.partition, *table.clustered_by)
        df.write.parquet(folder, partitionBy=table.partition, compression=_COMPRESSION)
        if still_current is not None:
            current_df = _cast_to_table_schema(table, still_current).drop("is_current")
            current_df.write.parquet(
                f"{folder}/is_current=true", "append", compression=_COMPRESSION
            )
        self.staged[table] = {
            "version": self.before.version(table) + 1,
            "folders": [*retained_folders, folder],
            "built_from": {
                source.name: self.before.version(source) for source in sources
            },
        }
        written_df = self.spark.read.schema(df.schema).parquet(folder)
        return written_df.selectExpr(*df.columns) if table.partition else written_df


def _parse_run_id(folder: str) -> str | None:
    name = folder.rpartition("/")[2]
    return name.removeprefix(_RUN_PREFIX) if name.startswith(_RUN_PREFIX) else None


def _cast_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    extra_columns = [name for name in df.columns if name not in table.stored_types]
    return df.selectExpr(*extra_columns, *table.casts)


def veto(changes: Changes) -> None:
    """Reject every transaction. Use as the audit hook for dry runs or to test failure recovery."""
    table_names = ", ".join(sorted(table.name for table in changes.staged))
    raise Vetoed(f"Held back the changes to {table_names}")


class Warehouse:
    """The tables stored under ``root``.

    The ``audit`` hook is called with each job's staged changes just before they are published, and
    can reject them by raising (write-audit-publish).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        audit: Callable[[Changes], None] | None = None,
    ):
        self.spark = spark
        self.folder = open_folder(spark, root)
        self.root = self.folder.uri
        self.audit = audit

    def snapshot(self) -> Snapshot:
        # HDFS replaces a file in two steps, between which only the pending manifest exists.
        manifest_json = (
            self.folder.read(_RECORD) or self.folder.read(_NEXT_RECORD) or b"{}"
        )
        return Snapshot(self.spark, json.loads(manifest_json))

    def read(self, table: Table) -> DataFrame:
        """Read the latest published version of the table, without bookkeeping columns."""
        return self.snapshot().read(table).drop(*table.bookkeeping)

    def keeps(self, history_table: Table) -> bool:
        """Return whether load runs merge into this history table. Only scratch warehouses skip any."""
        return True

    def begin(self, run: Run | None = None) -> Changes:
        return Changes(self.root, self.snapshot(), run or Run())

    def publish(self, changes: Changes) -> None:
        """Commit all staged writes atomically, unless the audit rejects them."""
        if changes.staged:
            if self.audit:
                self.audit(changes)
            self._record(changes.before, changes.staged)

    @contextmanager
    def changes(self, run: Run | None = None) -> Iterator[Changes]:
        """Open a transaction and publish it if the block exits without an error."""
        txn = self.begin(run)
        yield txn
        self.publish(txn)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a log table and commit immediately, bypassing the audit."""
        txn = self.begin()
        written_df = txn.append(table, df)
        self._record(txn.before, txn.staged)
        return written_df

    def adopt(self, paths_by_table: Mapping[Table, Sequence[str]]) -> None:
        """Initialize the warehouse from existing Parquet files or folders, without copying them."""
        snapshot = self.snapshot()
        if snapshot.record:
            raise ValueError(f"The warehouse at {self.root} has content already")
        entries = {
            table: {
                "version": 1,
                "folders": [qualify_path(self.spark, path) for path in paths],
            }
            for table, paths in paths_by_table.items()
        }
        self._record(snapshot, entries)

    def _record(self, base_snapshot: Snapshot, entries: Mapping[Table, dict]) -> None:
        if self.snapshot().record != base_snapshot.record:
            raise ConcurrentChangeError(
                f"Another job has published to {self.root} meanwhile"
            )
        manifest = {
            **base_snapshot.record,
            **{table.name: entry for table, entry in entries.items()},
        }
        self.folder.write(_NEXT_RECORD, json.dumps(manifest, indent=1).encode())
        self.folder.move(_NEXT_RECORD, _RECORD)
