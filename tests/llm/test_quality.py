from collections import Counter
from random import Random

from revisory.llm import queries
from revisory.llm.quality import clean_lines
from tests.llm.rows import (
    documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    as_dicts,
    assert_same_rows,
    run_reference_sql,
    read_table_rows,
    to_sorted_tuples,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = Random(1)
    fragments = [
        "a",
        "A",
        "b ",
        "a b ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "|",
        "\U0001f600",
    ]
    texts = [
        None,
        "",
        "a",
        "a a",
        "a a a",
        "a a a a",
        generate_text(1, 100_000) + "\nx y" * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    rows = [*enumerate(texts), (5, texts[5]), (None, "b")]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "_words", "_record"
    )

    actual = clean_lines(docs).toArrow()

    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert Counter(to_sorted_tuples(actual, "doc_id", *METRIC_COLUMNS)) == Counter(
        expected
    )
    assert set(to_sorted_tuples(actual, "_words", "_record")) == {("clash", "clash")}
    assert [
        doc_id
        for doc_id, is_kept in to_sorted_tuples(actual, "doc_id", "kept")
        if is_kept
    ] == [6]
    assert clean_lines(documents(spark, [])).isEmpty()


def test_removes_failing_lines_and_rejects_heavily_trimmed_documents(spark):
    failed_rule_by_line = {
        "Home | News | Sport | Contact.": "navigation",
        "» Read more…": "navigation",
        "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "buy cheap shoes online": "punctuation",
        "WIN!! NOW!! $$$ FREE!!": "punctuation",
    }
    valid_lines = [
        "",
        "Stop!",
        "He said: “Yes.”",
        "これは文です。",
        "As follows:",
        "It ends. Or does it",
    ]
    valid_lines.append(
        f"A paragraph on what a privacy policy is for. {generate_text(2)}"
    )
    body = "\n".join([generate_text(1), *valid_lines])
    rows = [(n, f"{line}\n{body}") for n, line in enumerate(failed_rule_by_line)]
    rows.append((9, f"{body}\n{generate_text(3, 120).replace(' ', ' | ')}"))

    *cleaned_rows, rejected_row = sorted(
        as_dicts(clean_lines(documents(spark, rows))), key=lambda r: r["doc_id"]
    )

    for row, rule in zip(cleaned_rows, failed_rule_by_line.values(), strict=True):
        assert (row["clean_text"], row[f"{rule}_lines"], row["kept"]) == (body, 1, True)
    assert (
        rejected_row["clean_text"],
        rejected_row["base_failed"],
        rejected_row["kept"],
    ) == (body, False, False)


def test_stored_documents_match_reference_sql_and_labels(spark, stored_dir, capsys):
    quality_df = queries.quality_verdicts(spark, stored_dir)
    plan = get_query_plan(quality_df.filter("kept"), capsys)
    assert "Exchange" not in plan and "Python" not in plan

    actual = quality_df.toArrow()
    expected = run_reference_sql("document_measures", stored_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    predictions = {
        row["doc_id"]: row["kept"] for row in actual.to_pylist() if row["n_words"] >= 50
    }
    labels = [
        row
        for row in read_table_rows(stored_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
