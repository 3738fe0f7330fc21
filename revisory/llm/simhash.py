"""Near-duplicate detection using SimHash with deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs in at most one bit. Such segment values share a variant with one bit masked as
a wildcard, so an equi-join on the variants finds them (Zhang et al., "HmSearch", 2013).

Only distinct segment values are indexed, so each variant matches at most two of them and the join
cannot be skewed. The fingerprints sharing one value, or two joined values, form a *cell*: a
candidate bucket in which exact distances are verified. Oversized cells are split recursively on
their remaining bits.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revisory.llm.corpus import max_rows_per_key, slice_by_budget, text_or_empty
from revisory.operators.components import connected_components
from revisory.operators.skew import find_hot_keys, salted_join
from revisory.session import materialize

_SEED = 42
_VOTE_BLOCK_SIZE = 65_535
_VERIFY_BATCH_SIZE = 200_000


def simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, ``fingerprint`` (long) and ``component_id`` of each input row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Null texts and texts without
    words have fingerprint zero and are matched like any other. Matching uses only the text, so
    duplicate rows and ids are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    row_count = fingerprints.count()
    clusters = materialize(_cluster_fingerprints(fingerprints, max_distance))
    component_ids = salted_join(
        clusters.drop("key"),
        _select_representatives(clusters),
        ["component"],
        hot=find_hot_keys(clusters, ["component"], row_count),
    ).select("fingerprint", F.col("key.id").alias("component_id"))
    hot_keys = find_hot_keys(fingerprints, ["fingerprint"], row_count)
    return salted_join(
        fingerprints, component_ids, ["fingerprint"], hot=hot_keys
    ).select(F.col("key.id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``simhash_groups`` component.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by text hash, and
    duplicate rows are reduced to one. Texts are shuffled once, by id, so large components cause
    no skew.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives = _select_representatives(
        _cluster_fingerprints(fingerprints, max_distance)
    )
    keyed_docs = docs.select(
        _row_key(id_column, text_column), F.struct("*").alias("row")
    )
    if max_rows_per_key(fingerprints, "key") > 1:
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(
        representatives.hint("shuffle_hash"), "key", "left_semi"
    ).select("row.*")


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, which must not be null.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, cell_limit: int = 2_048
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values for connected components.

    The edges give the same components as all pairs within ``max_distance``, but each cell emits a
    spanning forest instead of every pair. ``cell_limit`` bounds how many fingerprints are verified
    together and does not affect the components. At distance 3, no cell exceeds 2,048 fingerprints
    after three rounds of splitting.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    num_segments = max_distance // 2 + 1
    width = 64
    edges = []
    members = fingerprints.selectExpr(
        "0L AS cell", "fingerprint AS rest", "fingerprint"
    )
    while True:
        segments = _split_into_segments(members, width, num_segments)
        cells = materialize(_assign_cells(segments, -(-width // num_segments)))
        max_cell_size = cells.agg(F.max("size")).first()[0] or 0
        hot_keys = find_hot_keys(segments, ["scope", "value"], max_cell_size)
        members = salted_join(segments, cells, ["scope", "value"], hot=hot_keys)
        width -= width // num_segments
        if max_cell_size <= cell_limit or width < 2 * num_segments:
            return reduce(
                DataFrame.union, edges, _verify_candidates(members, max_distance)
            )
        edges.append(
            _verify_candidates(
                members.filter(F.col("size") <= cell_limit), max_distance
            )
        )
        oversized = members.filter(F.col("size") > cell_limit)
        members = materialize(oversized.select("cell", "rest", "fingerprint"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BLOCK_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BLOCK_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts null ids last."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("text_hash"),
    ).alias("key")


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    return materialize(
        docs.select(
            _row_key(id_column, text_column),
            simhash_fingerprint(text_or_empty(text_column), shingle_words).alias(
                "fingerprint"
            ),
            # A unique value lets a salted join spread identical rows across partitions.
            F.monotonically_increasing_id().alias("serial"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its ``component``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    return distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))


def _select_representatives(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("component").agg(F.min("key").alias("key"))


def _split_into_segments(
    members: DataFrame, width: int, num_segments: int
) -> DataFrame:
    """Explode the ``width`` bits of ``rest`` into one row per segment.

    Each row holds the segment's ``value`` and the remaining bits. Values are compared only within
    a ``scope``, which identifies one segment of one cell.
    """

    def extract_bits(low: int, high: int) -> Column:
        mask = -1 if high - low == 64 else (1 << (high - low)) - 1
        return F.shiftrightunsigned("rest", low).bitwiseAND(mask)

    bounds = pairwise(
        width * index // num_segments for index in range(num_segments + 1)
    )
    segments = (
        F.struct(
            F.xxhash64("cell", F.lit(low)).alias("scope"),
            extract_bits(low, high).alias("value"),
            F.shiftleft(extract_bits(high, width), low)
            .bitwiseOR(extract_bits(0, low))
            .alias("rest"),
        )
        for low, high in bounds
    )
    return members.select("fingerprint", F.inline(F.array(*segments)))


def _assign_cells(segments: DataFrame, segment_width: int) -> DataFrame:
    """Map each segment value to its cells, with each cell's fingerprint count as ``size``."""
    value_counts = materialize(
        segments.groupBy("scope", "value").agg(F.count("*").alias("size"))
    )
    variants = value_counts.withColumn(
        "wildcard", F.explode(F.sequence(F.lit(0), F.lit(segment_width - 1)))
    ).selectExpr(
        "scope",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS known",
        "getbit(value, wildcard) = 1 AS is_set",
        "size",
    )
    bit_unset = variants.filter("NOT is_set").drop("is_set")
    bit_set = (
        variants.filter("is_set").drop("is_set").withColumnRenamed("size", "other_size")
    )
    near_matches = bit_unset.join(
        bit_set.hint("merge"), ["known", "wildcard", "scope"]
    ).selectExpr(
        "scope",
        "explode(array(known, known | shiftleft(1L, wildcard))) AS value",
        "xxhash64(scope, known, wildcard) AS cell",
        "size + other_size AS size",
    )
    exact_matches = value_counts.filter("size > 1").withColumn(
        "cell", F.xxhash64("scope", "value")
    )
    return near_matches.unionByName(exact_matches)


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    cells = members.groupBy("cell").agg(F.collect_list("fingerprint").alias("members"))
    return cells.select("members").mapInArrow(
        partial(_spanning_edges, max_distance), "fingerprint long, root long"
    )


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cells in slice_by_budget(
            batch[0], batch[0].value_lengths(), _VERIFY_BATCH_SIZE
        ):
            hashes = cells.flatten().to_numpy()
            sizes = cells.value_lengths().to_numpy()
            cell_ends = np.repeat(np.cumsum(sizes), sizes)
            nodes, node_indices = np.unique(hashes, return_inverse=True)
            roots = np.arange(len(nodes))
            indices = np.arange(len(hashes))
            for offset in range(1, sizes.max()):
                indices = indices[indices + offset < cell_ends[indices]]
                distances = np.bitwise_count(
                    (hashes[indices] ^ hashes[indices + offset]).view("u8")
                )
                matches = indices[distances <= max_distance]
                _union_sets(
                    roots, node_indices[matches], node_indices[matches + offset]
                )
            non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"fingerprint": nodes[non_root], "root": nodes[roots[non_root]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place, pointing every node at the minimum node of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
