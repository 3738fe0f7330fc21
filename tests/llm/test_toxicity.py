"""The abusive texts in this module are synthetic test data."""

import numpy as np
import pyarrow as pa

from revisory.llm import queries, toxicity
from revisory.llm.corpus import read_corpus_table
from revisory.llm.toxicity import (
    fit_chain,
    sample_labelled_examples,
    score_toxicity,
    train_chain,
)
from tests.llm.rows import documents, generate_text, table, with_conflicting_columns
from tests.support import read_table_rows, to_sorted_tuples

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_held_out_accuracy_on_stored_documents(spark, stored_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{stored_dir}/documents.parquet")
    train_labels_df = read_corpus_table(spark, stored_dir, "labels").filter(
        "doc_id % 4 > 0"
    )
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    predictions = dict(
        to_sorted_tuples(
            queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "toxic"
        )
    )

    assert len(predictions) == len(read_table_rows(stored_dir, "documents"))
    held_out = [
        row for row in read_table_rows(stored_dir, "labels") if row["doc_id"] % 4 == 0
    ]
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if row["toxic"]])
        >= 0.75
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["toxic"]])
        <= 0.03
    )


def test_downstream_models_train_on_out_of_fold_probabilities(monkeypatch):
    rng = np.random.default_rng(0)
    original_fit = toxicity.fit_logistic
    calls = []

    def spy(sparse, dense, labels, training):
        model, probabilities = original_fit(sparse, dense, labels, training)
        calls.append((dense, training, probabilities))
        return model, probabilities

    monkeypatch.setattr(toxicity, "fit_logistic", spy)
    is_toxic = rng.random(300) < 0.4
    texts = pa.array(
        generate_text(n, 20) + " snarfblat" * flag
        for n, flag in enumerate(is_toxic.tolist())
    )

    chain = train_chain(
        texts, np.column_stack([is_toxic, is_toxic]), ["insult", "toxic"], folds=3
    )

    _, *fold_calls, (final_features, _, _) = calls
    assert (sum(~train_mask for _, train_mask, _ in fold_calls) == 1).all()
    for _, train_mask, probabilities in fold_calls:
        assert (final_features[~train_mask, 1] == probabilities[~train_mask]).all()
    assert chain.links[1, 1] > 0 and chain.links[1, 0] == 0


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 30) + " you snarfblat" * (n % 3 == 0)) for n in range(150)
    ]
    rows += [rows[0], (150, None), (151, ""), (None, "you snarfblat")]
    labels = [(n, int(n % 3 == 0)) for n in range(152)] + [
        (0, 0),
        (1, None),
        (None, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "toxic", "label", "id", "p_toxic"
    )

    examples_df = sample_labelled_examples(
        docs_df, table(spark, LABEL_SCHEMA, labels), sample_per_class=60
    )
    chain = fit_chain(
        examples_df.selectExpr("*", "boolean(NULL) AS threat"), ["threat", "toxic"]
    )

    assert dict(examples_df.groupBy("toxic").count().collect()) == {True: 50, False: 60}
    texts = [
        None,
        "",
        generate_text("a", 50_000),
        generate_text("a", 50_000) + " YOU Snarfblats!" * 300,
    ]
    unseen_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, texts[3])]), "toxic", "p_toxic"
    )
    scores = to_sorted_tuples(
        score_toxicity(unseen_df, chain), "doc_id", "toxic", "p_threat"
    )
    assert [toxic for _, toxic, _ in scores] == [False, False, False, True, True]
    assert max(p_threat for *_, p_threat in scores) < 0.1


def test_training_and_scoring_handle_empty_input(spark):
    chain = fit_chain(
        sample_labelled_examples(documents(spark, []), table(spark, LABEL_SCHEMA, [])),
        ["toxic"],
    )
    assert to_sorted_tuples(
        score_toxicity(documents(spark, [(1, "a")]), chain), "toxic"
    ) == [(False,)]
    assert to_sorted_tuples(score_toxicity(documents(spark, []), chain)) == []
