"""Approximate nearest neighbour search with a hash-prefix forest (Bawa et al., "LSH Forest", 2005).

Each tree hashes every vector to a long string of random-hyperplane bits and keeps the hashes
sorted. A query descends to its longest matching prefix in each tree. All trees then ascend
together, one bit at a time, until there are enough candidates, which are ranked by exact distance.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, so dense
clusters and heavily duplicated vectors do not cause skew. Query blocks are cogrouped with the
shards, and Spark merges the per-shard results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.operators.ordering import top_n_per_group
from revisory.session import materialize, get_parallelism

# A key stores the hash in this many low bits and the tree index in the bits above.
_HASH_BITS = 48
_MIN_SHARDS = 4
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "query_key", "vec_id", "found_after")]
    + [("score", pa.float64())]
)


@dataclass(frozen=True)
class ForestSettings:
    """Index and search settings for the LSH forest.

    A task holds one shard of about ``shard_rows`` vectors and ``block_rows`` queries.

    ``candidates`` is the number of vectors a query retrieves per shard. If None, it is calibrated
    to the smallest value that reaches ``target_recall`` against brute-force search on a sample of
    ``calibration_queries`` queries.
    """

    trees: int = 128
    candidates: int | None = None
    target_recall: float = 0.98
    calibration_queries: int = 100
    shard_rows: int = 16_384
    block_rows: int = 65_536
    seed: int = 0


class PrefixForest:
    """An LSH forest over one shard, with all trees concatenated into a single sorted array."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._vectors = vectors
        self._squares = np.square(vectors).sum(axis=1)
        self._centre = np.median(vectors, axis=0)
        planes = np.random.default_rng(seed).normal(
            size=(trees * _HASH_BITS, len(vectors.T))
        )
        self._planes = planes.astype(np.float32)
        keys = np.concatenate(
            [self.keys(block) for block in _iter_blocks(vectors)]
        ).T.copy()
        order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._rows = order.astype(np.int32).ravel()

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash key in each tree."""
        centred = vectors - self._centre
        # Only direction affects the hash, so rescale the vectors to fit the float32 range.
        exponents = np.frexp(np.abs(centred).max(axis=1, keepdims=True))[1]
        directions = np.ldexp(centred, -exponents).astype(np.float32)
        bits = np.packbits(directions @ self._planes.T > 0, axis=1)
        hash_bytes = bits.reshape(len(vectors), -1, _HASH_BITS // 8)
        hashes = np.pad(hash_bytes, ((0, 0), (0, 0), (8 - _HASH_BITS // 8, 0))).view(
            ">i8"
        )[..., 0]
        return hashes | np.arange(hashes.shape[1]) << _HASH_BITS

    def candidates(
        self, keys: np.ndarray, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate row indices and, for each, the number of rows retrieved before it.

        Retrieves at least ``min_candidates`` rows, or all rows if the shard has fewer. The descent
        is a binary search. Each ascent step uses the keys adjacent to the current ranges to skip
        to the next prefix length at which any tree has more rows, and reads only those rows.
        """
        num_vectors, num_found = len(self._vectors), 0
        seen = np.zeros(num_vectors, bool)
        found_after = np.empty(num_vectors, np.int64)
        starts = ends = self._keys.searchsorted(keys)
        while num_found < min(min_candidates, num_vectors):
            adjacent_keys = self._keys.take([starts - 1, ends], mode="wrap")
            suffix_bits = int((adjacent_keys ^ keys).min()).bit_length()
            prefixes = keys >> suffix_bits << suffix_bits
            new_starts, new_ends = self._keys.searchsorted(
                [prefixes, prefixes + (1 << suffix_bits)]
            )
            rows = self._rows[
                _expand_ranges(np.append(new_starts, ends), np.append(starts, new_ends))
            ]
            rows = rows[~seen[rows]]
            seen[rows], found_after[rows] = True, num_found
            starts = new_starts
            ends = new_ends
            num_found = np.count_nonzero(seen)
        rows = np.flatnonzero(seen)
        return rows, found_after[rows]

    def closest(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``rows`` and distances for the ``k`` nearest and any possible ties.

        Other rows are pruned using dot-product estimates with a rounding error bound, so exact
        distances are computed only for the few that remain.
        """
        indices = np.arange(len(rows))
        if len(rows) > k:
            squared_norms = self._squares[rows] + query @ query
            estimates = squared_norms - 2 * (self._vectors.take(rows, axis=0) @ query)
            error = squared_norms * (4 * (len(query) + 2) * np.finfo(float).eps)
            indices = indices[
                ~(estimates - error > np.partition(estimates + error, k - 1)[k - 1])
            ]
        return indices, np.sqrt(
            np.square(self._vectors[rows[indices]] - query).sum(axis=1)
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact Euclidean
    distance, and ties are broken by the smaller id. Every vector is indexed, but a query never
    matches its own id or a vector of a different dimension. Rows with a null id, or with a null,
    zero or non-finite vector, are dropped. Identical rows are deduplicated, but distinct vectors
    that share an id are all kept. Other columns are ignored. If either input is empty, the result
    is empty.
    """
    index_df, query_df = (
        materialize(_select_valid_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    num_candidates = settings.candidates or _calibrate_candidate_count(
        index_df, query_df, k, settings
    )
    return _search_index(index_df, query_df, k, num_candidates, settings).select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_df = vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_df.distinct().withColumns(
        {"key": F.xxhash64("id", "vector"), "dimensions": F.size("vector")}
    )


def _calibrate_candidate_count(
    index_df: DataFrame, query_df: DataFrame, k: int, settings: ForestSettings
) -> int:
    """Estimate the candidate count needed to reach the target recall on a sample of queries.

    With no candidate limit the search is exhaustive, and ``found_after`` records how many
    candidates were retrieved before each true neighbour.
    """
    sample = materialize(query_df.orderBy("key").limit(settings.calibration_queries))
    exact_results = _search_index(index_df, sample, k, np.iinfo(np.int64).max, settings)
    required = (
        exact_results.agg(F.percentile("found_after", settings.target_recall)).first()[
            0
        ]
        or 0
    )
    return max(int(np.ceil(required)), k) + 1


def _search_index(
    index_df: DataFrame,
    query_df: DataFrame,
    k: int,
    num_candidates: int,
    settings: ForestSettings,
) -> DataFrame:
    num_shards = max(-(-index_df.count() // settings.shard_rows), _MIN_SHARDS)
    num_blocks = max(-(-query_df.count() // settings.block_rows), 1)
    # Each (shard, block) tile is compute-heavy for its size, so Spark must not coalesce partitions.
    num_partitions = min(
        4 * num_shards * num_blocks, 16 * get_parallelism(index_df.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        replica_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))
        )
        replicated = df.withColumn(
            bucket_col, F.pmod("key", F.lit(num_buckets))
        ).withColumn(replica_col, replica_ids)
        tile_key = ("dimensions", "shard", "block")
        return replicated.repartition(num_partitions, *tile_key).groupBy(*tile_key)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(shard, block, k, num_candidates, settings)
            if shard and block
            else ()
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    shard_results = (
        group_by_tile(index_df, "shard", num_shards, "block", num_blocks)
        .cogroup(group_by_tile(query_df, "block", num_blocks, "shard", num_shards))
        .applyInArrow(
            search_tile,
            "query_id long, query_key long, vec_id long, found_after long, score double",
        )
    )
    return top_n_per_group(
        shard_results, ["query_id", "query_key"], ["score", "vec_id"], k
    )


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    num_candidates: int,
    settings: ForestSettings,
) -> Iterator[pa.RecordBatch]:
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard)
    forest = PrefixForest(vectors, settings.trees, settings.seed)
    for queries in _iter_blocks(block):
        query_vectors, results = _to_matrix(queries), []
        id_key_pairs = zip(queries["id"].to_pylist(), queries["key"].to_pylist())
        for id_and_key, query, keys in zip(
            id_key_pairs, query_vectors, forest.keys(query_vectors)
        ):
            rows, found_after = forest.candidates(keys, num_candidates)
            non_self = np.flatnonzero(ids[rows] != id_and_key[0])
            nearest, scores = forest.closest(rows[non_self], query, k)
            rows = rows[non_self[nearest]]
            found_after = found_after[non_self[nearest]]
            top_k = np.lexsort((ids[rows], scores))[:k]
            hits = zip(ids[rows[top_k]], found_after[top_k], scores[top_k])
            results += ((*id_and_key, *hit) for hit in hits)
        yield pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(_RESULT_SCHEMA))
        )


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers in each half-open range ``[start, end)``."""
    sizes = ends - starts
    cumulative_sizes = sizes.cumsum()
    return (ends - cumulative_sizes).repeat(sizes) + np.arange(cumulative_sizes[-1])


def _to_matrix(table: pa.Table) -> np.ndarray:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(len(table), -1)


def _iter_blocks[T](rows: T, size: int = 256) -> Iterator[T]:
    return (rows[start : start + size] for start in range(0, len(rows), size))
