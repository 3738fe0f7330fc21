"""End-to-end tests for the corpus pipeline. The secret token in the test documents is fake."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revisory.llm.corpus import DOCUMENT_COLUMNS
from revisory.llm.queries import resolve_vocabulary_file
from revisory.session import materialize
from tests.llm.rows import documents, generate_text, with_conflicting_columns
from tests.support import to_sorted_tuples


def test_each_stage_output_propagates_to_packed_sequences(spark):
    long_text = generate_text("long", 20_000)
    secret_text = f"{generate_text(1)} token=0123456789abcdef01 it is."
    texts = {
        1: long_text,
        2: long_text + " More.",
        3: secret_text,
        4: f"Home | News | Shop\n{generate_text(2)}",
    }
    texts |= {
        5: None,
        6: "",
        7: "spam " * 99,
        8: generate_text(3).replace(" ", "$$$ "),
        None: generate_text(4),
    }
    rows = [
        (n, text, None, None, text and len(text) or None) for n, text in texts.items()
    ]
    docs = documents(spark, rows + rows[2:4])
    results = []

    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "kept", "key", "redacted", "ids"),
                "",
            )
        )
        results.append(docs.toArrow())

    assert all(
        tuple(result.column_names) == DOCUMENT_COLUMNS for result in results[:-1]
    )
    filtered, deduplicated, redacted, mixed, packed = results
    assert to_sorted_tuples(filtered, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
        (4,),
        (None,),
    ]
    assert to_sorted_tuples(deduplicated, "doc_id") == [(1,), (3,), (4,), (None,)]
    expected_texts = {
        1: long_text,
        3: f"{generate_text(1)} token=[REDACTED] it is.",
        4: generate_text(2),
        None: generate_text(4),
    }
    expected_rows = [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert to_sorted_tuples(redacted, "doc_id", "text", "n_chars") == expected_rows
    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert copy_counts.keys() == expected_texts.keys() and set(
        copy_counts.values()
    ) <= {1, 2}

    tokenizer = Tokenizer.from_file(resolve_vocabulary_file())
    ids_by_doc = {}
    for doc_id, serial, _, ids in to_sorted_tuples(
        packed, "doc_id", "serial", "start", "ids"
    ):
        ids_by_doc.setdefault((doc_id, serial), []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    assert Counter(doc_id for doc_id, _ in ids_by_doc) == copy_counts
    for (doc_id, _), ids in ids_by_doc.items():
        assert ids == [
            *tokenizer.encode(expected_texts[doc_id], add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize(
    "stage, ids",
    [
        ("simhash_near_dedup", [1, 3, None]),
        ("secret_scan", [1, 2, 3, 3, None]),
        ("source_mixing", [3, 3, 3, 3, None, None]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, stage, ids):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "one two", None, "a")] * 2,
        (None, "three", None, "b"),
    ]
    filler_rows = [(4, generate_text(1, 15), None, "c")]
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, rows + filler_rows), ""
    )
    assert [
        doc_id for (doc_id,) in to_sorted_tuples(result, "doc_id") if doc_id != 4
    ] == ids


def test_empty_input_produces_no_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main(
        ["--data", str(tmp_path), "--output", str(tmp_path / "packed")]
    )
    packed_df = spark.read.parquet(str(tmp_path / "packed"))
    assert packed_df.isEmpty() and packed_df.columns == ["sequence_id", "tokens", "ids"]
