import zlib

import numpy as np

from revisory.llm import queries
from revisory.llm.language import fit_language_model, identify_languages
from tests.llm.rows import documents, generate_text, with_conflicting_columns
from tests.support import as_dicts, read_table_rows, to_sorted_tuples

LATIN, CYRILLIC, NORDIC, GREEK = (
    syllables.split()
    for syllables in (
        "ba do fi gu ka",
        "ба до фи гу ка",
        "ør sk æn yt ås",
        "πα τι κο λυ με",
    )
)


def test_held_out_accuracy_on_stored_documents(spark, stored_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(stored_dir, "documents")
    }
    predictions = as_dicts(queries.language_predictions(spark, stored_dir))

    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert to_sorted_tuples(predictions, "doc_id", "held_out") == expected
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                r["lang_pred"] == labels[r["doc_id"]]
                for r in predictions
                if r["held_out"]
            ]
        )
        > 0.98
    )


def test_handles_multiple_scripts_unseen_language_and_edge_cases(spark):
    variants = [("sr", LATIN), ("sr", CYRILLIC), ("no", NORDIC)]
    train_rows = [
        (n, generate_text(n, 20 + n, variants[n % 3][1]), variants[n % 3][0])
        for n in range(60)
    ]
    train_rows += [
        (60, None, "xx"),
        (61, "123", "xx"),
        (62, generate_text(0, 50, GREEK), None),
        train_rows[0],
    ]
    model = fit_language_model(documents(spark, train_rows), sample_per_language=30)
    texts = [
        generate_text("new", 80, syllables) for syllables in (LATIN, CYRILLIC, GREEK)
    ]
    texts += [None, "", "12 + 3 €", "7 " * 200_000 + generate_text("end", 500, NORDIC)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_conflicting_columns(
        documents(spark, rows), "language", "cosine", "label"
    )

    predictions = as_dicts(identify_languages(docs, model))

    assert set(model.languages) == {"sr", "no"} and len(model.languages) > 2
    by_id = {row["doc_id"]: row for row in predictions}
    assert len(predictions) == len(rows) and by_id[0]["label"] == "clash"
    assert [by_id[n]["language"] for n in (0, 1, None, 2)] == ["sr", "sr", "sr", "und"]
    assert min(by_id[0]["cosine"], by_id[1]["cosine"]) > 0.9 and by_id[2]["rejected"]
    assert {(by_id[n]["nearest_language"], by_id[n]["cosine"]) for n in (3, 4, 5)} == {
        ("und", 0)
    }
    assert by_id[6]["nearest_language"] == "no"


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "a")]), model), "language"
    ) == [("und",)]
    assert to_sorted_tuples(identify_languages(documents(spark, []), model)) == []
