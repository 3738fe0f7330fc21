"""Queries that run each operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisory.llm.corpus import read_corpus_table
from revisory.llm.language import fit_language_model, identify_languages
from revisory.llm.main_text import extract_main_text
from revisory.llm.mixing import CorpusMix, MixRecipe
from revisory.llm.packing import chunk_documents, assign_pieces_to_sequences
from revisory.llm.prefix_forest import nearest_neighbours
from revisory.llm.quality import clean_lines
from revisory.llm.secret_scan import PATTERN_KINDS, get_frequent_words, scan_secrets
from revisory.llm.simhash import simhash_groups
from revisory.llm.toxicity import (
    SEED_WORDS,
    fit_chain,
    sample_labelled_examples,
    score_toxicity,
    with_seeded_categories,
)
from revisory.llm.warc import read_warc, write_warc
from revisory.session import materialize, scratch_path

MIX_RECIPE = MixRecipe(weights=(5, 2, 1), volume=1.5, max_copies=2)
END_OF_DOCUMENT_ID = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def resolve_vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path. The directory defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError("Name the folder of the vocabularies, or set TOKENIZER_DIR")
    return os.path.join(vocab_dir, "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces, layout = chunk_documents(
        docs, resolve_vocabulary_file(tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_pieces_to_sequences(checksums, layout).select(*PIECE_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and pass/fail flags."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        *("navigation_lines", "boilerplate_lines", "punctuation_lines"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5x the corpus size."""
    plan = CorpusMix(read_corpus_table(spark, data_dir, "documents"), MIX_RECIPE).plan()
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "nearest_language AS lang_pred",
        "cosine AS score",
        "rejected",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, without including the secret values."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(docs, get_frequent_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity labels and probabilities with a classifier chain fitted on labelled data."""
    docs = read_corpus_table(spark, data_dir, "documents")
    examples = sample_labelled_examples(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    chain = fit_chain(
        materialize(with_seeded_categories(examples)), [*SEED_WORDS, "toxic"]
    )
    return score_toxicity(docs, chain).select(
        "doc_id",
        "toxic",
        F.col("p_toxic").alias("score"),
        *(f"p_{name}" for name in SEED_WORDS),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files in the shared scratch directory and report each page's record.

    For response records, size and digest are computed from the payload as read back. Revisit
    records have no payload, so their values come from the headers.
    """
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).filter(
        F.col("record_type").isin("response", "revisit")
    )
    is_response = F.col("record_type") == "response"
    size = F.when(is_response, F.length("payload")).otherwise(F.col("payload_length"))
    digest = F.when(is_response, _base32_sha1("payload")).otherwise(
        F.substring_index("payload_digest", ":", -1)
    )
    return records.select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.col("refers_to_page_id").alias("refers_to"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each with an id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _base32_sha1(column: str) -> Column:
    """Return the Base32 SHA-1 digest, converting every ten hex digits to eight Base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(column), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(
        F.array_join(digits, ""),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
