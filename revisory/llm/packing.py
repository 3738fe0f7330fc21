"""Pack documents into training sequences using cutting-stock column generation.

Documents are tokenized once and split only where they exceed the sequence length. Spark aggregates
the pieces into a length histogram, a linear program over that histogram selects packing patterns,
and Spark ranks the pieces of each length and assigns them to the patterns' slots in rank order.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisory.llm.corpus import text_or_empty
from revisory.llm.cutting_stock import Plan, build_length_classes, plan_patterns
from revisory.llm.tokens import TOKEN_ID_DTYPE, token_ids
from revisory.session import materialize, get_parallelism

_PIECE_KEY = ["serial", "start"]
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class PackingLayout:
    """The maximum piece length, the piece count per length class, and the packing patterns."""

    piece_tokens: int
    classes: dict[int, int]
    patterns: Plan

    @property
    def sequences(self) -> int:
        return sum(count for _, count in self.patterns)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, **options
) -> DataFrame:
    """Return the pieces from ``chunk_documents`` with ``sequence_id`` and ``offset`` added."""
    return assign_pieces_to_sequences(
        *chunk_documents(docs, tokenizer_file, end_id, **options)
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    capacity: int = 2_048,
    max_padding: float = 0.02,
    max_classes: int = 192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, PackingLayout]:
    """Tokenize documents, split them into pieces, and plan sequences of ``capacity`` tokens.

    Each piece has its document's id, ``serial`` and ``doc_tokens``, and its own ``start``,
    ``length`` and ``ids``. Every token, including the ``end_id`` appended to each document, belongs
    to exactly one piece. Null or empty text yields only ``end_id``. Every row is treated as a
    document, and ``serial`` is a surrogate key that distinguishes duplicate rows and null ids.
    Other columns are ignored, and empty input yields no pieces.
    """
    ids = token_ids(text_or_empty(text_column), tokenizer_file, end_id)
    tokenized = docs.select(F.col(id_column).alias("id"), ids.alias("ids")).selectExpr(
        "*",
        "monotonically_increasing_id() AS serial",
        f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS doc_tokens",
    )
    doc_columns = ("id", "serial", "doc_tokens")
    chunks = tokenized.select(
        *doc_columns, _chunk_token_ids(F.lit(0).cast("long"), capacity)
    )
    chunks = materialize(chunks, compression="zstd")
    histogram = dict(chunks.groupBy("length").count().collect())
    layout = plan_layout(histogram, capacity, max_padding, max_classes)
    if layout.piece_tokens < capacity:
        chunks = chunks.select(
            *doc_columns, _chunk_token_ids(F.col("start"), layout.piece_tokens)
        )
    return chunks.withColumnRenamed("id", id_column), layout


def plan_layout(
    histogram: Mapping[int, int], capacity: int, max_padding: float, max_classes: int
) -> PackingLayout:
    """Plan sequences from a length ``histogram`` of pieces with up to ``capacity`` tokens.

    Some length distributions pack poorly, such as when every piece is just over half a sequence.
    The maximum piece length is then halved until the sequence count exceeds the theoretical
    minimum by at most the fraction ``max_padding``.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = math.ceil(total_tokens / capacity * (1 + max_padding))
    piece_tokens = capacity
    while True:
        length_counts = Counter()
        for length, count in histogram.items():
            length_counts[piece_tokens] += length // piece_tokens * count
            length_counts[length % piece_tokens] += count
        del length_counts[0]
        classes = build_length_classes(+length_counts, max_classes)
        layout = PackingLayout(piece_tokens, classes, plan_patterns(classes, capacity))
        if layout.sequences <= max_sequences:
            return layout
        piece_tokens //= 2


def assign_pieces_to_sequences(pieces: DataFrame, layout: PackingLayout) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its contiguous ``offset`` in that sequence.

    Ranking uses only the key and length columns, so all other columns are shuffled just once.
    """
    slots = _build_slot_ranges(pieces.sparkSession, layout.patterns)
    assigned = (
        _rank_within_class(pieces.select(*_PIECE_KEY, "length"), layout.classes)
        .join(F.broadcast(slots), "slot_length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) % sequences")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("slot_length"), "rank"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    positions = assigned.select(*_PIECE_KEY, "sequence_id", offset.alias("offset"))
    return pieces.join(positions.hint("shuffle_hash"), _PIECE_KEY)


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, capacity: int = 2_048
) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``tokens`` count and ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
    pad = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.call_function(
        "rpad", F.col("ids"), F.lit(capacity * TOKEN_ID_DTYPE.itemsize), pad
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("tokens") == 1, F.col("ids")).otherwise(padded)
    )


def _chunk_token_ids(start: Column, max_tokens: int) -> Column:
    """Explode ``ids`` into (``start``, ``length``, ``ids``) rows, with offsets from ``start``."""
    token_bytes = TOKEN_ID_DTYPE.itemsize

    def split_ids(ids: Column) -> Column:
        num_tokens = (F.octet_length(ids) / token_bytes).cast("int")
        return F.transform(
            F.sequence(F.lit(0), num_tokens - 1, F.lit(max_tokens)),
            lambda offset: F.struct(
                (start + offset).alias("start"),
                F.least(num_tokens - offset, F.lit(max_tokens))
                .cast("long")
                .alias("length"),
                F.substring(
                    ids, offset * token_bytes + 1, max_tokens * token_bytes
                ).alias("ids"),
            ),
        )

    # Bind ids as a lambda argument so a long document is copied from its row once, not per piece.
    return F.inline(F.transform(F.array("ids"), split_ids)[0])


def _rank_within_class(pieces: DataFrame, classes: Mapping[int, int]) -> DataFrame:
    """Add each piece's length class as ``slot_length`` and its zero-based ``rank`` in that class.

    Each class is hash-partitioned into a number of buckets proportional to its size, and each
    bucket is ranked independently. Regardless of skew, the total bucket count is at most the
    number of classes plus a few per task.
    """
    spark = pieces.sparkSession
    bucket_rows = sum(classes.values()) / (_BUCKETS_PER_TASK * get_parallelism(spark))
    upper_bounds = sorted(classes)
    lengths = range(1, max(upper_bounds, default=0) + 1)
    slot_lengths = [
        upper_bounds[bisect_left(upper_bounds, length)] for length in lengths
    ]
    rows = zip(
        lengths,
        slot_lengths,
        (math.ceil(classes[bound] / bucket_rows) for bound in slot_lengths),
    )
    lookup = _create_small_df(spark, list(rows), "length", "slot_length", "buckets")
    key_hash = F.xxhash64(*_PIECE_KEY)
    bucketed = pieces.join(F.broadcast(lookup), "length").withColumn(
        "bucket", F.pmod(key_hash, "buckets")
    )
    bucket_key = ["slot_length", "bucket"]
    running_count = F.sum("count").over(
        Window.partitionBy("slot_length").orderBy("bucket")
    )
    bucket_offsets = (
        bucketed.groupBy(bucket_key)
        .count()
        .select(*bucket_key, (running_count - F.col("count")).alias("rank"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(bucket_key).orderBy(key_hash, *_PIECE_KEY)
        )
        - 1
    )
    return bucketed.join(F.broadcast(bucket_offsets), bucket_key).withColumn(
        "rank", F.col("rank") + local_rank
    )


def _build_slot_ranges(spark: SparkSession, patterns: Plan) -> DataFrame:
    """Map each class's rank ranges to patterns. The table's size depends only on the classes."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in patterns:
        for length, slots_per_sequence in pattern.items():
            first_rank = next_rank[length]
            next_rank[length] += slots_per_sequence * num_sequences
            rows.append(
                (length, first_rank, next_rank[length], first_sequence, num_sequences)
            )
        first_sequence += num_sequences
    return _create_small_df(
        spark,
        rows,
        "slot_length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "sequences",
    )


def _create_small_df(
    spark: SparkSession, rows: list[tuple[int, ...]], *names: str
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
