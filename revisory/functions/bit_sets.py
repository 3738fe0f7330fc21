"""Exact distinct counts of integers using bitmaps, to avoid shuffling one row per value.

Add :func:`bitmap_word_index` to the grouping keys, then sum :func:`count_distinct_in_word`. Each
task packs its values into 64-bit words, one bit per value, so only the words are shuffled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(column: str) -> Column:
    return F.expr(f"shiftright({column}, 6)")


def count_distinct_in_word(column: str) -> Column:
    return F.expr(f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))")
