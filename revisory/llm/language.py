"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Each
language has a few k-means centroids, so it can cover multiple scripts and styles. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if it is
further from that centroid than nearly all of the language's training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisory.llm.corpus import sample_per_label, text_or_empty, with_struct_fields
from revisory.llm.features import NGRAM_BITS, ngram_counts

UNDETERMINED = "und"

_NUM_BUCKETS = 1 << NGRAM_BITS
_KMEANS_ITERATIONS = 8
_DISTANCE_BINS = 1_000


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. ``centroids`` has one column per entry of ``languages``.

    ``radius`` maps each language to the cosine distance beyond which a text is rejected. The model
    uses 128 KB per centroid, regardless of corpus size.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radius: dict[str, float]

    def classify(self, text: str) -> tuple[str, str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0, True
        buckets, weights = _tfidf_unit_vector(text, self.idf)
        cosines = weights @ self.centroids.take(buckets, axis=0)
        nearest = self.languages[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        rejected = 1 - cosine > self.radius.get(nearest, 1.0)
        return UNDETERMINED if rejected else nearest, nearest, cosine, rejected


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1_000,
    coverage: float = 0.995,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter in their text.

    Centroids are fitted on at most ``sample_per_language`` distinct texts per language. Document
    frequencies and rejection radii (the ``coverage`` quantile of each language's distances) use
    all training rows. If there are no training rows, the model has no languages.
    """
    training_df = docs.select(
        F.col(language_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    ).filter(F.isnotnull("label") & F.col("text").rlike(r"\p{L}"))
    idf = _inverse_document_frequencies(training_df)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = [
            _tfidf_unit_vector(text, idf) for text in sorted(sample["text"].to_pylist())
        ]
        centroids = list(_spherical_kmeans(vectors, centroids_per_language))
        return pa.table(
            {"label": sample["label"][: len(centroids)], "centroid": centroids}
        )

    centroid_table = (
        sample_per_label(training_df, sample_per_language)
        .groupBy("label")
        .applyInArrow(fit_centroids, "label string, centroid array<float>")
        .toArrow()
        .sort_by("label")
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_BUCKETS)
    )
    model = LanguageModel(
        idf, centroids.T.copy(), tuple(centroid_table["label"].to_pylist()), {}
    )
    return replace(model, radius=_fit_rejection_radii(training_df, model, coverage))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``language``, ``nearest_language``, ``cosine`` and ``rejected`` columns to every row.

    ``language`` is ``und`` for rejected texts. Null texts and texts without letters are rejected
    with a cosine of zero, and their nearest language is also ``und``. Predictions depend only on
    the full text, so duplicate rows get the same result. Ties are broken by language name. Input
    columns with these names are overwritten and all others are preserved. Empty input returns no
    rows. No shuffle is required.
    """
    return with_struct_fields(
        docs, _predict_language(text_or_empty(text_column), model)
    )


def _predict_language(text: Column, model: LanguageModel) -> Column:
    @F.arrow_udf(
        "language string, nearest_language string, cosine double, rejected boolean"
    )
    def classify(texts: pa.Array) -> pa.Array:
        columns = zip(*(model.classify(text.as_py()) for text in texts))
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in columns],
            ["language", "nearest_language", "cosine", "rejected"],
        )

    return classify(text)


def _tfidf_unit_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = ngram_counts(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(training_df: DataFrame) -> np.ndarray:
    """Compute IDF weights, pre-aggregating so that only one row per task and bucket is shuffled."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = training_df.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_BUCKETS)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    # Every text contains the single-space n-gram, so the maximum frequency is the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> np.ndarray:
    """Return unit-length centroids, one per row. Empty clusters are dropped."""
    seed_indices = np.random.default_rng(0).permutation(len(vectors))[:num_clusters]
    assignments = enumerate(vectors[index] for index in seed_indices)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, _NUM_BUCKETS), np.float32)
        for cluster, (buckets, weights) in assignments:
            sums[cluster, buckets] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            ((centroids[:, vector[0]] @ vector[1]).argmax(), vector)
            for vector in vectors
        ]
    return centroids


def _fit_rejection_radii(
    training_df: DataFrame, model: LanguageModel, coverage: float
) -> dict[str, float]:
    """Estimate each language's radius from a distance histogram of correctly classified texts."""
    distance_bin = F.floor((1 - F.col("cosine")) * _DISTANCE_BINS) + 1
    label_window = Window.partitionBy("label")
    cumulative_share = F.sum("count").over(label_window.orderBy("step")) / F.sum(
        "count"
    ).over(label_window)
    return dict(
        identify_languages(training_df, model)
        .filter("label = nearest_language")
        .groupBy("label", distance_bin.alias("step"))
        .count()
        .withColumn("covered", cumulative_share)
        .filter(F.col("covered") >= coverage)
        .groupBy("label")
        .agg(F.min("step") / _DISTANCE_BINS)
        .collect()
    )
