"""Line-level quality filtering using only Spark built-in functions.

Each line is checked against punctuation, navigation and boilerplate rules. Failing lines are
removed, and a document is rejected if too much of its text is removed. All computation is
per row, so there is no shuffle and no risk of key skew.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisory.llm.corpus import (
    WORD_PATTERN,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
    split_words,
)

# Navigation link text, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "continue reading",
    "learn more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)

# Phrases found in legal, consent and placeholder notices.
BOILERPLATE_PHRASES = (
    "©",
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_LINE_RULE_NAMES = ("navigation", "boilerplate", "punctuation")
_SYMBOL = "[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?~^=_{}\\]"
_MENU_SEPARATOR = " [|>»›·•/](?= |$)"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|[:;]\s*+$"""
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails *navigation* if it is a navigation phrase, or a delimited list whose items average
    at most ``menu_item_chars`` characters. It fails *boilerplate* if it contains a boilerplate
    phrase and has at most ``notice_chars`` characters; longer lines are treated as prose. It fails
    *punctuation* if it has no sentence terminator, or if symbols, exclamation marks and question
    marks make up more than ``max_noise`` of the line and total at least four characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.3
    max_noise: float = 0.12
    menu_item_chars: int = 30
    notice_chars: int = 200
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_column: str = "text"
) -> DataFrame:
    """Add cleaned text, quality metrics and pass/fail flags to every row.

    * ``clean_text``: the lines that pass, including blank lines. ``navigation_lines``,
      ``boilerplate_lines`` and ``punctuation_lines`` count removed lines by the first rule they
      fail, and ``lost_share`` is the fraction of characters removed.
    * Computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
      (lines that contain a word and duplicate an earlier line) and ``n_repeat_words`` (words in a
      trigram that occurs more than once).
    * ``base_failed``: the document has too few words or too many repeated words. ``kept``: it
      passes those checks and ``lost_share`` is at most ``max_loss``.

    Null text is treated as empty: all counts are zero and the row is rejected. Text is never
    truncated, and duplicate rows get identical results. Input columns with any of these names are
    overwritten and all others are preserved. Empty input yields no rows.
    """
    text = text_or_empty(text_column)
    words_col, lines_col, windows_col, starts_col, repeats_col = temp_columns = [
        unused_column_name(docs, name)
        for name in ("_words", "_lines", "_windows", "_starts", "_repeats")
    ]
    features_df = (
        docs.withColumn(words_col, split_words(text))
        .withColumn(windows_col, _sorted_word_windows(F.col(words_col)))
        .withColumns(
            {
                starts_col: _repeated_window_starts(F.col(windows_col)),
                lines_col: _classify_lines(text, rules),
            }
        )
        .withColumn(repeats_col, _count_covered_words(F.col(starts_col)))
    )
    result = _build_quality_result(
        text, F.col(words_col), F.col(lines_col), F.col(repeats_col), rules
    )
    return with_struct_fields(features_df, result).drop(*temp_columns)


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _classify_lines(text: Column, rules: QualityRules) -> Column:
    """Return each line's ``text`` and ``status``: blank, clean, or the first rule it fails."""

    def classify_line(line: Column) -> Column:
        num_chars = F.length(line)
        is_short = num_chars <= rules.notice_chars
        num_separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
        is_menu = num_separators >= F.greatest(
            F.lit(2), num_chars / rules.menu_item_chars - 1
        )
        is_link = is_short & line.rlike(
            rf"^\P{{L}}*+{_phrases_to_regex(rules.navigation_phrases)}\P{{L}}*+$"
        )
        is_noisy = F.regexp_count(line, F.lit(_NOISE)) > F.greatest(
            F.lit(3), num_chars * rules.max_noise
        )
        status = (
            F.when(~line.rlike(WORD_PATTERN), "blank")
            .when(is_link | is_menu, "navigation")
            .when(
                is_short & line.rlike(_phrases_to_regex(rules.boilerplate_phrases)),
                "boilerplate",
            )
            .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
            .otherwise("clean")
        )
        return F.struct(line.alias("text"), status.alias("status"))

    return F.transform(F.split(text, "\n"), classify_line)


def _sorted_word_windows(words: Column) -> Column:
    """Return each sliding window's ``words`` and ``start``, sorted so duplicates are adjacent."""
    num_windows = F.size(words) - (_WINDOW_WORDS - 1)
    shifted = (F.slice(words, shift + 1, num_windows) for shift in range(_WINDOW_WORDS))
    windows = F.arrays_zip(
        F.arrays_zip(*shifted).alias("words"),
        F.sequence(F.lit(1), num_windows).alias("start"),
    )
    return F.when(num_windows > 0, F.sort_array(windows))


def _repeated_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, index + step)["words"] for step in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, counting overlaps only once."""
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS)
        ),
    )
    return F.coalesce(_array_sum(new_word_counts), F.lit(0))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _build_quality_result(
    text: Column,
    words: Column,
    lines: Column,
    n_repeat_words: Column,
    rules: QualityRules,
) -> Column:
    def filter_lines(*statuses: str) -> Column:
        return F.filter(lines, lambda line: line["status"].isin(*statuses))["text"]

    non_blank_lines = filter_lines("clean", *_LINE_RULE_NAMES)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": n_repeat_words,
        **{f"{rule}_lines": F.size(filter_lines(rule)) for rule in _LINE_RULE_NAMES},
    }
    n_words = F.size(words).cast("long")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    line_chars = F.greatest(F.length(text) - F.size(lines) + 1, F.lit(1))
    lost_share = (
        F.length(F.array_join(filter_lines(*_LINE_RULE_NAMES), "")) / line_chars
    )
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array_join(filter_lines("clean", "blank"), "\n").alias("clean_text"),
        lost_share.alias("lost_share"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_loss)).alias("kept"),
    )
