"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba do fi gu ka le mi no pu ra se ti vo wu za".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, num_words: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a single line of ``num_words`` synthetic words, punctuated into sentences."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (n % 9 == 0 or n == num_words) for n, word in enumerate(words, 1)
    )


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, padding rows shorter than the schema with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(column_names, F.lit("clash")))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
