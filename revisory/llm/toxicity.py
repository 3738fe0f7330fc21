"""Toxicity scoring with a classifier chain (Read et al., 2011).

Categories are predicted in order by linear models, each using the text features and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later models
rely on them only to the extent that they generalize to unseen text.
"""

import pickle
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.llm.corpus import sample_per_label, text_or_empty, with_struct_fields
from revisory.llm.features import WORD_BITS, word_counts
from revisory.llm.logistic import SparseRows, fit_logistic, sigmoid

# English seed words used to categorize toxic examples. A match never labels a text as toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain, with one column of coefficients per category.

    ``weights`` has one row per feature hash bucket in ``buckets``. ``links`` has one row for the
    bias, then one per preceding category's probability, which only later categories use.
    """

    categories: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        bucket_mask = np.zeros(1 << WORD_BITS, bool)
        bucket_mask[self.buckets] = True
        logits = np.zeros((len(texts), len(self.categories)))
        for row, text in enumerate(texts):
            buckets, values = _extract_features(text.as_py())
            known = bucket_mask[buckets]
            logits[row] = (
                values[known] @ self.weights[self.buckets.searchsorted(buckets[known])]
            )
        inputs = np.ones((len(texts), 1))
        for stage in range(len(self.categories)):
            stage_logits = logits[:, stage] + inputs @ self.links[: stage + 1, stage]
            inputs = np.column_stack([inputs, sigmoid(stage_logits)])
        return inputs[:, 1:]


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 3_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> DataFrame:
    """Sample ``text`` and ``toxic`` for up to ``sample_per_class`` documents of each class.

    Ids are sampled first and then broadcast to avoid shuffling the corpus. Rows with a null id,
    label or text are dropped. An id with conflicting labels is treated as toxic, and an id with
    several texts contributes only one.
    """
    doc_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("label") > 0).alias("label"))
    )
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).dropna()
    return (
        texts.join(F.broadcast(sample_per_label(doc_labels, sample_per_class)), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", F.col("label").alias("toxic"))
    )


def with_seeded_categories(
    examples: DataFrame, seeds: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Add a weak label per category, true for ``toxic`` texts matching one of its seed words."""
    patterns = {
        name: rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})"
        for name, words in seeds.items()
    }
    return examples.withColumns(
        {
            name: F.col("toxic") & F.col("text").rlike(pattern)
            for name, pattern in patterns.items()
        }
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 3,
    max_examples: int = 6_000,
) -> ToxicityChain:
    """Fit the chain on ``text`` and one boolean label column per category, in the given order.

    Training runs in a single task on at most ``max_examples`` distinct rows. Null labels are
    treated as false. A category with no positive examples is never predicted.
    """
    label_columns = (
        F.coalesce(F.col(name).cast("boolean"), F.lit(False)) for name in categories
    )
    training_df = examples.select(
        F.lit(True).alias("label"),
        text_or_empty("text").alias("text"),
        F.array(*label_columns).alias("flags"),
    )

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("text")
        labels = np.array(sample["flags"].to_pylist())
        chain = train_chain(sample["text"], labels, categories, folds)
        return pa.table({"chain": [pickle.dumps(vars(chain))]})

    sample = sample_per_label(training_df, max_examples)
    fitted = sample.groupBy("label").applyInArrow(fit, "chain binary").collect()
    if not fitted:
        return train_chain(
            pa.array([""]), np.zeros((1, len(categories)), bool), categories, folds
        )
    return ToxicityChain(**pickle.loads(fitted[0].chain))


def train_chain(
    texts: pa.Array, labels: np.ndarray, categories: Sequence[str], folds: int
) -> ToxicityChain:
    """Train the chain, assigning folds in contiguous blocks so adjacent near-duplicates share one."""
    buckets, values = zip(*(_extract_features(text.as_py()) for text in texts))
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(indices) for indices in buckets]
    )
    buckets, values = np.concatenate(buckets), np.concatenate(values)
    is_frequent = np.bincount(buckets, minlength=1) > 1
    sparse = SparseRows(rows, buckets, values).where(is_frequent[buckets])
    sparse = sparse._replace(
        columns=np.cumsum(is_frequent, dtype=np.int32)[sparse.columns] - 1
    )

    fold_ids = np.arange(len(texts)) * 8 * folds // len(texts) % folds
    inputs, models = np.ones((len(texts), 1)), []
    for target in labels.T:
        models.append(
            fit_logistic(sparse, inputs, target, np.ones(len(texts), bool))[0]
        )
        if len(models) < len(categories):
            fold_probs = [
                fit_logistic(sparse, inputs, target, fold_ids != k)[1]
                for k in range(folds)
            ]
            inputs = np.column_stack([inputs, np.choose(fold_ids, fold_probs)])

    selected = np.unique(np.concatenate([model.columns for model in models]))
    weights = np.zeros((len(selected), len(models)))
    links = np.zeros((len(models), len(models)))
    for stage, model in enumerate(models):
        weights[selected.searchsorted(model.columns), stage] = model.weights
        links[: stage + 1, stage] = model.dense
    return ToxicityChain(
        tuple(categories), np.flatnonzero(is_frequent)[selected], weights, links
    )


def score_toxicity(
    docs: DataFrame,
    chain: ToxicityChain,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``p_<category>`` probability column per category and a boolean ``toxic`` column.

    ``toxic`` is true when the last category's probability is strictly greater than ``threshold``.
    Null text is treated as empty, and empty text provides no evidence of toxicity. Texts are not
    truncated, and duplicate rows get identical scores. Existing columns with these names are
    replaced and all others are kept. Empty input returns no rows. No shuffle is required.
    """
    names = [f"p_{category}" for category in chain.categories]

    @F.arrow_udf(", ".join(["toxic boolean", *(f"`{name}` double" for name in names)]))
    def score(texts: pa.Array) -> pa.Array:
        columns = chain.probabilities(texts).T
        return pa.StructArray.from_arrays(
            [columns[-1] > threshold, *columns], ["toxic", *names]
        )

    return with_struct_fields(docs, score(text_or_empty(text_column)))


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets and log counts, length-normalized so chance matches weigh less in long texts."""
    buckets, counts = word_counts(text)
    return (
        buckets,
        np.log1p(counts, dtype=np.float32) / (1 + len(buckets) / 200) ** 0.25,
    )
