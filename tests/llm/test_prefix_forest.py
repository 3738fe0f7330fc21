import numpy as np
import pyarrow as pa
import pytest

from revisory.llm import queries
from revisory.llm.prefix_forest import PrefixForest, ForestSettings, nearest_neighbours
from tests.llm.rows import table, with_conflicting_columns
from tests.support import get_data_dir, read_table_rows, to_sorted_tuples

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Validate ranks and scores, then return recall@10 against brute force. IDs are row indices."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[:10]))
    return hits / (10 * len(query_ids))


def test_candidates_are_exactly_the_longest_prefix_matches():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.05, (2_000, 16)
    )
    forest = PrefixForest(vectors, trees=8, seed=0)
    query_keys = forest.keys(vectors[:1] + 0.01)[0]
    unmatched_bits = np.array(
        [int(bits).bit_length() for bits in (forest.keys(vectors) ^ query_keys).min(1)]
    )

    rows, prefix_ranks = forest.candidates(query_keys, 25)

    assert (
        rows.tolist()
        == np.flatnonzero(unmatched_bits <= np.sort(unmatched_bits)[24]).tolist()
    )
    assert prefix_ranks.tolist() == [
        (unmatched_bits < unmatched_bits[row]).sum() for row in rows
    ]
    assert rows.max() < 40


@pytest.mark.parametrize("trees", [1, 5])
@pytest.mark.parametrize("scale", [1e-100, 1, 1e100])
def test_exhaustive_search_ranks_all_rows_by_prefix_length(trees, scale):
    vectors = np.random.default_rng(2).normal(size=(100, 8)).repeat(2, axis=0) * scale
    forest = PrefixForest(vectors, trees, seed=0)
    index_keys = forest.keys(vectors)
    assert len(np.unique(index_keys[:, 0])) == 100
    for query_keys in forest.keys(np.r_[vectors, -vectors]):
        unmatched_bits = np.array(
            [int(bits).bit_length() for bits in (index_keys ^ query_keys).min(1)]
        )
        rows, prefix_ranks = forest.candidates(query_keys, 1_000)
        assert rows.tolist() == list(range(200))
        assert (
            prefix_ranks.tolist()
            == np.sort(unmatched_bits).searchsorted(unmatched_bits).tolist()
        )


@pytest.mark.parametrize("origin", [0, 1e4, 1e9])
def test_rounding_error_does_not_drop_nearest_neighbours_or_ties(origin):
    vectors = origin + np.random.default_rng(3).integers(0, 4, (500, 6)) / 10
    distances = np.sqrt(np.square(vectors - vectors[0]).sum(axis=1))

    indices, scores = PrefixForest(vectors, 1, seed=0).closest(
        np.arange(500), vectors[0], 10
    )

    assert set(indices) >= set(np.flatnonzero(distances <= np.sort(distances)[9]))
    assert scores.tolist() == distances[indices].tolist()


def test_recall_on_stored_embeddings(spark):
    data_dir = get_data_dir("sf0.1")
    rows = to_sorted_tuples(
        read_table_rows(data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = to_sorted_tuples(queries.embedding_neighbours(spark, data_dir))
    assert (
        compute_recall(
            neighbours,
            np.array([embedding for _, embedding in rows]),
            range(0, len(rows), 100),
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_calibration_queries_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(100, rng.uniform(1, 5, (3_000, 1)), (3_000, 24)).astype("f4")
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    settings = ForestSettings(
        trees=32, calibration_queries=30, shard_rows=500, block_rows=100
    )
    neighbours = to_sorted_tuples(
        nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 10 = 0"), 10, settings
        )
    )
    assert compute_recall(neighbours, vectors.astype(float), range(0, 3_000, 10)) >= 0.9


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (9, [1, 1]),
        (4, [1, 2]),
        (3, [2, 1]),
        (5, [1, 1, 1]),
    ]
    rows += [(None, [1, 1]), *enumerate(invalid_vectors, 100)]
    vectors_df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows), "id", "key", "score", "rank", "shard"
    )

    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (0, 5) OR vec_id >= 100")
    )

    assert to_sorted_tuples(neighbours_df) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 1.0),
    ]
    assert (
        to_sorted_tuples(
            nearest_neighbours(table(spark, VECTOR_SCHEMA, []), vectors_df)
        )
        == []
    )
    assert (
        to_sorted_tuples(
            nearest_neighbours(vectors_df, table(spark, VECTOR_SCHEMA, []))
        )
        == []
    )
