"""Detect and redact secrets.

Three fixed regexes match machine-generated tokens. Human-chosen passwords have no fixed format,
so every value in a credential context is also scored by ``guess_cost``: placeholders and common
words score low, and values that are hard to guess are reported.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.llm.corpus import text_or_empty, with_struct_fields
from revisory.llm.guess_cost import GuessCostModel

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "password")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 12
_TOKEN_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}

_CREDENTIAL_KEYWORD = (
    "pass(?:word|wd|phrase|code)|[_.]pass|pwd|secret|token|credential"
    "|(?:api|access|private|secret)[_-]?key"
)
_CREDENTIAL_NAME = rf"[\w:.-]*?(?:{_CREDENTIAL_KEYWORD})"
_QUOTED_VALUE = r"""(?: "((?:[^"\\\n]++|\\.)++)" | '((?:[^'\\\n]++|\\.)++)' )"""
# Function calls and key lookups reference a secret without exposing its value.
_CODE_EXPRESSION = r"""[A-Z_][A-Z_.]*+ (?: \( (?: ["')] | [A-Z_.]++[,)=] ) | \[["'] )"""
# An unquoted value ends before trailing punctuation or the next URL query parameter.
_UNQUOTED_VALUE = rf"""(?!{_CODE_EXPRESSION}) ["']? ((?: [^\s"'&,;.)]++ | [,;.)]++(?=[^\s"']) | &(?!\w++=) )++)"""
# Every alternative captures exactly one group: the value.
_CREDENTIAL_CONTEXT = re.compile(
    rf"""(?:{_CREDENTIAL_KEYWORD})(?:[_-]?key)? (?:["']\]?)? [ \t]*+
            (?: (?: :[ ]\w++[ ]= | [=!]==? ) [ \t]*+ {_QUOTED_VALUE}
              | (?> => | := | : | =(?!=) ) [ \t]*+ (?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE}) )
        | \(["']{_CREDENTIAL_NAME}["'],[ ]*+ {_QUOTED_VALUE}
        | <{_CREDENTIAL_NAME}> ([^<\n]++) </{_CREDENTIAL_NAME}>
        | (?:identified[ ]by|with[ ]password)[ ]++ {_QUOTED_VALUE}
        | --pass(?:word|wd)[ ]++(?!-) (?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})
        | -(?<=[ ]-)(?:u|-user)[ ]["']?[\w.@-]++: {_UNQUOTED_VALUE}
        | password[ ]is[ ]++(?=\S*[0-9]) {_UNQUOTED_VALUE}
        | authorization["']?:[ ]*+["']?(?:bearer|basic)[ ]++([\w.~+/=-]+)
        | ://[^\s:/@]*+:([^\s/@]++)@
        | -----BEGIN[ ](?:[A-Z]++[ ])?PRIVATE[ ]KEY(?:[ ]BLOCK)?-----
            (?:\r?\n[ \t]*+[\w-]++:[ ][^\n]*+){{0,8}}+ \s*+
            ( (?:\s*+[A-Z0-9+/=\\]{{16,}}+)++ (?:(?:\s++[A-Z0-9+/=]++){{1,2}}(?=\s*+-----END))? )
    """,
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_PLACEHOLDER_PATTERN = re.compile(r"<.*>|\[.*\]|[$%]?\{.*\}|\$[A-Z_]+|%[A-Z_]+%")
# Matches every text the detection patterns above can match, and is much cheaper to evaluate.
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL_KEYWORD}|authorization|private key|identified by| -u | --user )|://|AKIA|[0-9a-f]{{16}}"

_FINDING_ARROW_TYPE = pa.struct(
    [("kind", pa.string())]
    + [(name, pa.int64()) for name in ("start", "end", "value_start")]
    + [("guess_bits", pa.float64())]
)
_FINDINGS_DDL = "array<struct<kind:string, start:long, end:long, value_start:long, guess_bits:double>>"


class Finding(NamedTuple):
    """A secret's span in code points, end-exclusive. An ``assign`` span includes the key name."""

    kind: str
    start: int
    end: int
    value_start: int
    guess_bits: float | None = None


def get_frequent_words(
    docs: DataFrame, limit: int = 30_000, *, text_column: str = "text"
) -> list[str]:
    """Return the most frequent words, for use as an attack dictionary in the corpus's languages.

    Only words in prose are counted, so a widely duplicated secret does not enter the dictionary.
    """
    prose_word_pattern = F.lit(r"(?<=\p{L}) (\p{L}{3,24}+)(?![^\s.,])")
    words = docs.select(
        F.explode(F.regexp_extract_all(text_column, prose_word_pattern)).alias("word")
    )
    cased_counts = words.groupBy("word").count()
    counts = cased_counts.groupBy(F.lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    return [word for word, _ in counts.orderBy(F.desc("count"), "word").take(limit)]


def scan_secrets(
    docs: DataFrame,
    dictionary: Sequence[str] = (),
    *,
    min_bits: float = 28.0,
    marker: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of ``Finding`` sorted by start and kind, and ``redacted`` text.

    A value in a credential context is reported as a ``password`` if its guess cost is at least
    ``min_bits`` for an attacker with the ranked ``dictionary``. ``redacted`` is the text with every
    secret value replaced by ``marker``. Null or empty text has no findings and is left unchanged.
    Text is never truncated, and duplicate rows get identical results. Input columns with these two
    names are overwritten and all others are preserved. Empty input yields no rows. No shuffle is
    required.
    """
    model = GuessCostModel(dictionary)

    @F.arrow_udf(f"struct<secrets: {_FINDINGS_DDL}, redacted: string>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[i].as_py()
            if findings := find_secrets(text, model, min_bits):
                secrets[i], redacted[i] = findings, redact(text, findings, marker)
        columns = pa.array(secrets, pa.list_(_FINDING_ARROW_TYPE)), pa.array(
            redacted, pa.string()
        )
        return pa.StructArray.from_arrays(columns, ["secrets", "redacted"])

    scanned = with_struct_fields(docs, scan_batch(text_or_empty(text_column)))
    return scanned.withColumn("redacted", F.coalesce("redacted", text_column))


def find_secrets(text: str, model: GuessCostModel, min_bits: float) -> list[Finding]:
    findings = [*_find_by_pattern(text), *_find_by_guess_cost(text, model, min_bits)]
    return sorted(
        findings, key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind))
    )


def redact(text: str, findings: Sequence[Finding], marker: str) -> str:
    """Replace each secret value with ``marker``, merging overlapping spans."""
    parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= position:
            parts += text[position:start], marker
        position = max(position, end)
    return "".join(parts) + text[position:]


def _find_by_pattern(text: str) -> Iterator[Finding]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_CHARS:
            yield Finding("assign", *match.span(), match.start(2))
    for kind, pattern in _TOKEN_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Finding(kind, *match.span(), match.start())


def _find_by_guess_cost(
    text: str, model: GuessCostModel, min_bits: float
) -> Iterator[Finding]:
    for match in _CREDENTIAL_CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        value = text[start:end]
        if (
            not _PLACEHOLDER_PATTERN.fullmatch(value)
            and (bits := model.bits(value)) >= min_bits
        ):
            yield Finding("password", start, end, start, bits)
