"""SCD Type 2 history: every version of a key, with its validity interval.

Changes are detected by ``record_hash``. Hashes do not compress, so released rows may carry
``record_text`` instead, which is hashed only after their last shuffle.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisory.functions.layout import SHA256_PATTERN
from revisory.operators.ordering import with_sequence_columns
from revisory.operators.placement import BUCKET_COLUMN, repartition_by_key
from revisory.operators.skew import HotKeys, find_hot_keys
from revisory.session import materialize

RELEASE_ORDER = ("source_release_ts", "batch_id")


def version_order() -> list[Column]:
    """Return the ascending sort columns for a key's versions. A null ``valid_to_ts`` sorts last."""
    return [
        F.col("valid_from_ts"),
        F.col("valid_to_ts").isNull(),
        F.col("valid_to_ts"),
        F.col("batch_id"),
        F.col("record_hash"),
    ]


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current, without the versioning columns."""
    return history.filter("is_current").drop(
        "record_hash", "valid_from_ts", "valid_to_ts", "is_current", "changed_in"
    )


def rows_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that were valid at ``as_of``, regardless of later releases."""
    if as_of.tzinfo is None:
        raise ValueError("The instant needs a time zone")
    valid_to = F.col("valid_to_ts")
    return history.filter(
        (F.col("valid_from_ts") <= as_of) & (valid_to.isNull() | (valid_to > as_of))
    )


def with_record_hash(df: DataFrame) -> DataFrame:
    """Replace ``record_text``, if present, with its ``record_hash``."""
    hash_sql = "sha2(record_text, 256) AS record_hash"
    return df.selectExpr(
        *(hash_sql if name == "record_text" else name for name in df.columns)
    )


def pack_hash(df: DataFrame) -> DataFrame:
    """Pack hex ``record_hash`` values as binary to halve their shuffle size. Others are kept."""
    is_hex = F.col("record_hash").rlike(SHA256_PATTERN)
    return df.withColumn("_digest", F.when(is_hex, F.unhex("record_hash"))).withColumn(
        "record_hash", F.expr("IF(_digest IS NULL, record_hash, NULL)")
    )


def unpack_hash(df: DataFrame) -> DataFrame:
    record_hash = F.expr("coalesce(record_hash, lower(hex(_digest)))")
    return df.withColumn("record_hash", record_hash).drop("_digest")


def union_stored_and_released(
    stored: DataFrame, released: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both inputs, partitioned by ``keys``, with ``record_hash`` and an ``is_stored`` flag."""
    unioned = stored.withColumn("is_stored", F.lit(True)).unionByName(
        released.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )
    partitioned = unpack_hash(repartition_by_key(pack_hash(unioned), keys))
    if "record_text" not in partitioned.columns:
        return partitioned
    record_hash = F.expr("coalesce(record_hash, sha2(record_text, 256))")
    return partitioned.withColumn("record_hash", record_hash).drop("record_text")


def build_versions(
    releases: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Build the history from scratch for any number of ``releases``, in one shuffle.

    ``releases`` has at most one row per key and batch. A row starts a new version if its hash
    differs from the previously released one. It is valid until the next version, whose batch ID
    is recorded in ``closed_by``. ``is_first`` marks each key's earliest version.
    """
    return with_record_hash(_compute_versions(releases, keys, hot))


def _compute_versions(
    releases: DataFrame, keys: Sequence[str], hot: HotKeys | None
) -> DataFrame:
    content_column = (
        "record_text" if "record_text" in releases.columns else "record_hash"
    )

    def build_intervals(
        df: DataFrame, partition_by: Sequence[str], hot_keys: HotKeys
    ) -> DataFrame:
        with_previous = with_sequence_columns(
            df, partition_by, RELEASE_ORDER, previous=[content_column], hot=hot_keys
        )
        changed = with_previous.filter(
            f"{content_column} IS DISTINCT FROM previous_{content_column}"
        )
        with_next = with_sequence_columns(
            changed, partition_by, RELEASE_ORDER, following=RELEASE_ORDER, hot=hot_keys
        )
        return with_next.selectExpr(
            *releases.columns,
            "source_release_ts AS valid_from_ts",
            "next_source_release_ts AS valid_to_ts",
            "next_source_release_ts IS NULL AS is_current",
            "next_batch_id AS closed_by",
            f"previous_{content_column} IS NULL AS is_first",
        )

    if hot is None:
        hot = find_hot_keys(releases, keys)
    regular_df = releases.filter(~hot.matches()) if hot else releases
    versions = build_intervals(
        repartition_by_key(regular_df, keys),
        [BUCKET_COLUMN, *keys],
        HotKeys(tuple(keys)),
    )
    return (
        versions.union(build_intervals(releases.filter(hot.matches()), keys, hot))
        if hot
        else versions
    )


def merge_versions(
    current: DataFrame,
    releases: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Merge ``releases`` into a history's ``current`` rows, in release order.

    ``change_type`` is ADDED for a new version, CLOSED for a stored version that ends, and null for
    an unchanged one. Only a key's first incoming version is compared with the stored rows. A
    current row with a different hash is closed when that version starts. A current row with the
    same hash is kept instead of that version and takes its end timestamp.

    Closed versions are never read, and the current rows are shuffled once.
    """
    versions = materialize(_compute_versions(releases, keys, hot), compression="zstd")
    key_window = Window.partitionBy(BUCKET_COLUMN, *keys)
    is_incoming = F.expr(
        " AND ".join(["NOT is_stored", *(f"{name} IS NOT NULL" for name in keys)])
    )
    successor = F.struct(
        "record_hash", "batch_id", "valid_from_ts", "valid_to_ts", "closed_by"
    )
    same_hash_sql = "is_stored AND record_hash = successor.record_hash"
    valid_to_sql = (
        f"IF({same_hash_sql}, successor.valid_to_ts, successor.valid_from_ts)"
    )
    stored_updates = {
        "change_type": f"IF({valid_to_sql} IS NULL, NULL, 'CLOSED')",
        "closed_by": f"IF({same_hash_sql}, successor.closed_by, successor.batch_id)",
        "valid_to_ts": f"coalesce({valid_to_sql}, valid_to_ts)",
        "is_current": f"{valid_to_sql} IS NULL",
    }
    merged = (
        union_stored_and_released(current, versions.filter("is_first"), keys)
        .withColumn(
            "successor", F.first(F.when(is_incoming, successor), True).over(key_window)
        )
        .withColumn("repeated", F.bool_or(F.expr(same_hash_sql)).over(key_window))
        .filter("is_stored OR repeated IS NOT TRUE")
        .withColumn("change_type", F.lit("ADDED"))
        .withColumns(
            {
                c: F.expr(f"IF(is_stored, {sql}, {c})")
                for c, sql in stored_updates.items()
            }
        )
    )
    later_versions = with_record_hash(versions.filter("NOT is_first"))
    columns = ["closed_by", *current.columns]
    return merged.selectExpr("change_type", *columns).union(
        later_versions.selectExpr("'ADDED'", *columns)
    )
