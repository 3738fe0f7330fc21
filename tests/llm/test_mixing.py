from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from revisory.llm import queries
from revisory.llm.mixing import CorpusMix, MixRecipe, pivotal_sample
from revisory.settings import HOT_KEY_ROWS
from tests.llm.rows import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import as_dicts, read_table_rows, to_sorted_tuples


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, excess = dict.fromkeys(sizes, 0), Fraction(3, 2) * sizes.total()
    while excess:
        below_cap = [source for source in sizes if targets[source] < 2 * sizes[source]]
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(weights[s] for s in below_cap)
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 2 * sizes[source]) for source in sizes}
    return targets


def assert_valid_plan(plan: list[dict], rows: list[tuple]) -> None:
    expected = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows
    )
    assert Counter(to_sorted_tuples(plan, "doc_id", "source", "size")) == expected
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in plan:
        sizes[row["source"]] += row["size"]
        rows_by_source[row["source"]].append(row)
    for source, target in reference_targets(sizes).items():
        for row in rows_by_source[source]:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
            assert (
                abs(row["copies"] - (target / sizes[source] if row["size"] else 0)) < 1
            )
        abs_error = abs(sum(row["taken"] for row in rows_by_source[source]) - target)
        assert abs_error <= max(row["size"] for row in rows_by_source[source]) / 2


def test_stored_documents_meet_source_targets_within_half_a_document(spark, stored_dir):
    rows = to_sorted_tuples(
        read_table_rows(stored_dir, "documents"), "doc_id", "text", "lang", "source"
    )
    assert_valid_plan(as_dicts(queries.source_mix(spark, stored_dir)), rows)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark, configure):
    sources = ["a", "B", "￿", "\U0001f600", "", None]
    rows = [(n, generate_text(n, 1 + n % 17), "en", sources[n % 6]) for n in range(120)]
    rows += [
        (200, None, None, "a"),
        (201, " ", None, "0"),
        (202, generate_text(0, 900), None, "B"),
    ]
    rows += [(7, generate_text(7, 30), "en", "￿")] * 40 + [(None, "x y", "en", "a")] * 9
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "row", "size", "serial", "copies", "twin"
    )
    recipe = MixRecipe((5, 2, 1), volume=1.5, fan_in=4)

    plan = as_dicts(CorpusMix(docs, recipe).plan())
    configure(HOT_KEY_ROWS, 20)
    mixed_df = CorpusMix(docs.repartition(3), recipe).documents()

    assert_valid_plan(plan, rows)
    assert mixed_df.columns == docs.columns
    expected = [
        (row["doc_id"], row["source"]) for row in plan for _ in range(row["copies"])
    ]
    assert Counter(to_sorted_tuples(mixed_df, "doc_id", "source")) == Counter(expected)


def test_pivotal_sample_preserves_inclusion_probability_across_sizes(spark):
    size = F.element_at(F.lit([1, 10, 100]), (F.col("id") % 3 + 1).cast("int")).cast(
        "long"
    )
    candidate = F.struct(size, F.xxhash64("id"), "id", 0.3 * size).cast(
        "struct<size: long, draw: long, serial: long, mass: double>"
    )
    candidates_df = spark.range(15_000).select(
        F.lit("all").alias("source"),
        (F.col("id") % 500).alias("node"),
        candidate.alias("entrant"),
    )
    sample_counts = Counter(
        serial % 3
        for (serial,) in to_sorted_tuples(pivotal_sample(candidates_df, 500, 30))
    )
    assert [
        sample_counts[size_class] / 5_000 for size_class in range(3)
    ] == pytest.approx([0.3] * 3, abs=0.02)
    assert (
        abs(
            sample_counts[0]
            + 10 * sample_counts[1]
            + 100 * sample_counts[2]
            - 0.3 * 555_000
        )
        <= 50
    )


def test_named_weights_exclude_unlisted_sources_and_respect_max_copies(spark):
    rows = [
        (1, generate_text(1, 60_000), "en", "a"),
        (2, "y", "en", None),
        (3, "z", "en", "b"),
    ]
    plan = CorpusMix(
        documents(spark, rows), MixRecipe({"a": 1, None: 9}, volume=10, max_copies=3)
    ).plan()
    assert to_sorted_tuples(plan, "doc_id", "taken") == [(1, 180_000), (2, 3), (3, 0)]
    with pytest.raises(ValueError, match="not negative"):
        MixRecipe((1, -1))
