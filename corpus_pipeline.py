"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return only the ``documents`` columns. Nulls in columns that a stage does
not read pass through, text is never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from revisory.llm.mixing import CorpusMix
from revisory.llm.packing import assemble_sequences, pack_documents
from revisory.llm.quality import clean_lines
from revisory.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIX_RECIPE,
    PIECE_COLUMNS,
    resolve_vocabulary_file,
)
from revisory.llm.secret_scan import get_frequent_words, scan_secrets
from revisory.llm.simhash import drop_near_duplicates
from revisory.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return _with_text_column(
        clean_lines(docs.select(*DOCUMENT_COLUMNS)).filter("kept"), "clean_text"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Identical rows belong to the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text stays null."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _with_text_column(scan_secrets(docs, get_frequent_words(docs)), "redacted")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times, preserving its id. Texts with no words are excluded."""
    return CorpusMix(docs.select(*DOCUMENT_COLUMNS), MIX_RECIPE).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids``. Each document copy has a unique ``serial``."""
    pieces = pack_documents(docs, resolve_vocabulary_file(), END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *PIECE_COLUMNS, "serial", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as shared Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_text_column(docs: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` with ``column`` and recompute ``n_chars`` where the text changed."""
    n_chars = F.when(F.col(column) != F.col("text"), F.length(column)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": F.col(column), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table of the sequences"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id to pad with"
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data), args.pad_id).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
