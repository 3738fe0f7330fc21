from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from revisory.llm import queries
from revisory.llm.simhash import drop_near_duplicates, link_fingerprints, simhash_groups
from revisory.settings import HOT_KEY_ROWS
from tests.llm.rows import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table_rows, to_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    tokens = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in split_words(text)
    ]
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "distance, cell_limit", [(3, 2_048), (3, 6), (1, 2_048), (5, 40)]
)
def test_linked_components_match_all_pairs_comparison(spark, distance, cell_limit):
    rng, fingerprints = Random(distance), set()
    for bit_positions in [range(64)] * 40 + [range(32), range(40, 64), range(26, 38)]:
        fingerprint = rng.getrandbits(64)
        for _ in range(8 if len(bit_positions) == 64 else 60):
            for bit in rng.sample(bit_positions, rng.randint(1, distance + 2)):
                fingerprint ^= 1 << bit
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )

    edges = to_sorted_tuples(link_fingerprints(fingerprints_df, distance, cell_limit))

    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_on_stored_documents(spark, stored_dir):
    docs = read_table_rows(stored_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    components = reference_connected_components(
        set(fingerprints.values()),
        find_near_duplicate_pairs(set(fingerprints.values()), 3),
    )
    members = defaultdict(list)
    for doc_id, fp in fingerprints.items():
        members[components[fp]].append(doc_id)
    expected = [
        (doc_id, f"{fp:016x}", min(members[components[fp]]))
        for doc_id, fp in fingerprints.items()
    ]
    assert to_sorted_tuples(queries.near_duplicate_groups(spark, stored_dir)) == sorted(
        expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark, configure):
    configure(HOT_KEY_ROWS, 2)
    long_text = generate_text("long", 70_000)
    rows = [(5, None), (6, ""), (7, " \x0b\n")]
    rows += [(8, "É a\xa0B"), (9, "É\tA\xa0b"), (10, "é a\xa0b")]
    rows += [
        (2, long_text),
        (2, long_text),
        (None, long_text + " more"),
        (None, generate_text(1)),
        (8, generate_text(2)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "row", "fingerprint", "component_id"
    )

    actual = [
        (doc_id, fp % 2**64, component)
        for doc_id, fp, component in to_sorted_tuples(simhash_groups(docs_df))
    ]
    deduplicated_df = drop_near_duplicates(docs_df)

    components = [5, 5, 5, 8, 8, 10, 2, 2, 2, None, 8]
    expected = [
        (doc_id, reference_fingerprint(text), c)
        for (doc_id, text), c in zip(rows, components)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = [rows[index] for index in (0, 3, 5, 6, 9, 10)]
    assert sorted(
        to_sorted_tuples(deduplicated_df, "doc_id", "text"), key=str
    ) == sorted(expected_rows, key=str)


def test_empty_input_returns_no_groups(spark):
    assert to_sorted_tuples(simhash_groups(documents(spark, []))) == []
