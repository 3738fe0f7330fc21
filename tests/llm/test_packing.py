import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revisory.llm import queries, tokens
from revisory.llm.cutting_stock import (
    find_best_patterns,
    build_length_classes,
    plan_patterns,
    solve_relaxation,
)
from revisory.llm.packing import assemble_sequences, pack_documents, plan_layout
from tests.llm.rows import documents, generate_text, with_conflicting_columns
from tests.support import as_dicts, get_data_dir, read_table_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.resolve_vocabulary_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validate_sequence_lengths(chunks: list[dict], capacity: int) -> list[int]:
    """Return sequence lengths, asserting contiguous IDs and offsets and no capacity overflow."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]] and chunk["length"] > 0
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text()
    encoder = tokens.TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [*" \n\x0b\x1c\xa0́\0eΣİ7.", "'s", "Word", "<|endoftext|>", "語"]

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), min_size=2))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[1:]
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts)[1:])] == expected

    assert_token_ids_match()


def test_knapsack_finds_optimal_pattern_for_each_length():
    lengths = np.array([3, 5, 7, 11])
    rng = np.random.default_rng(1)
    feasible = np.array([p for p in product(range(9), repeat=4) if p @ lengths <= 25])
    for prices in rng.uniform(-0.2, 1, (50, 4)):
        patterns = find_best_patterns(lengths, prices, 25)
        optimal_values = [
            (feasible[feasible[:, item] > 0] @ prices).max() for item in range(4)
        ]
        assert (patterns @ lengths <= 25).all() and patterns @ prices == pytest.approx(
            optimal_values
        )


def test_lp_relaxation_matches_textbook_optimum():
    # Chvátal, "Linear Programming", chapter 13: LP optimum 452.25 rolls, integer optimum 453.
    demand = {14: 211, 31: 395, 36: 610, 45: 97}
    patterns, usage = solve_relaxation(
        np.array([*demand]), np.array([*demand.values()]), 100
    )
    assert usage.sum() == pytest.approx(452.25)
    assert usage @ patterns == pytest.approx([*demand.values()])
    assert sum(repeats for _, repeats in plan_patterns(demand, 100)) == 453


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.sampled_from([1, 2, 7, 1_000, 10**11 + 1]))
)
def test_patterns_cover_every_chunk_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(histogram, 64):
        assert sum(length * count for length, count in pattern.items()) <= 64
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram


def test_frequent_lengths_are_not_rounded():
    assert build_length_classes({1: 500, 9: 1, 10: 300, 50: 2, 60: 1}, 3) == {
        1: 500,
        10: 301,
        60: 3,
    }


def test_reduces_chunk_size_only_when_documents_pack_poorly():
    poor_fit = plan_layout({1_100: 1_000}, 2_048, 0.02, 192)
    exact_fit = plan_layout({1_100: 1_000, 948: 1_000}, 2_048, 0.02, 192)
    assert poor_fit.piece_tokens < 2_048 and poor_fit.sequences <= 548
    assert (exact_fit.piece_tokens, exact_fit.sequences) == (2_048, 1_000)


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 20_000)),
        (None, generate_text(2)),
        *[(4, generate_text(3, 9))] * 30,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "serial", "start", "length", "offset"
    )

    packed_df = pack_documents(docs, queries.resolve_vocabulary_file(), 1, capacity=96)

    chunks, sequences = as_dicts(packed_df), {}
    for sequence_id, count, ids in to_sorted_tuples(
        assemble_sequences(packed_df, pad_id=70_000, capacity=96)
    ):
        sequences[sequence_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[sequence_id][count:] == [70_000] * (count.bit_count() > 1) * (
            96 - count
        )
    assert len(validate_sequence_lengths(chunks, 96)) == len(sequences)
    ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids = sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        ids_by_doc[chunk["doc_id"], chunk["serial"]] += ids
    actual = Counter((doc_id, *ids) for (doc_id, _), ids in ids_by_doc.items())
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text in rows)


def test_stored_documents_are_packed_with_little_padding(spark, ids_of):
    data_dir = get_data_dir("sf0.001")
    ids_by_doc = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_table_rows(data_dir, "documents")
    }
    chunks = as_dicts(queries.packed_pieces(spark, data_dir))

    expected = [
        (
            doc_id,
            start,
            zlib.crc32(np.array(ids[start : start + 2_048], "<u4")),
            len(ids),
        )
        for doc_id, ids in sorted(ids_by_doc.items())
        for start in range(0, len(ids), 2_048)
    ]
    assert (
        to_sorted_tuples(chunks, "doc_id", "start", "ids_crc32", "doc_tokens")
        == expected
    )
    assert np.mean(validate_sequence_lengths(chunks, 2_048)) > 0.98 * 2_048
