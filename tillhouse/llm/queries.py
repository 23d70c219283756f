"""Queries that run each operator with production settings on a full table in ``location``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tillhouse.llm.contamination import find_contamination
from tillhouse.llm.corpus import read_table
from tillhouse.llm.main_text import extract_main_text, train_extractor
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.packing import split_documents, pack_pieces, compute_pool_count
from tillhouse.llm.paragraphs import remove_repeated_paragraphs
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.repeats import remove_repeated_spans
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.session import new_shared_path


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Find which documents contain which benchmark items."""
    docs, items = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's counts and quality filter results for its language and source."""
    return evaluate_quality(read_table(spark, location, "documents")).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["base_failed", "kept", "broken_rules"],
    )


def page_main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, location, "pages"), train_extractor())
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_file_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Write the corpus as token files in shared storage, read them back and checksum the ids."""
    output_dir = new_shared_path(spark, "trial")
    write_token_files(read_table(spark, location, "documents"), output_dir)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_span_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove repeated 200-byte spans and return per-document counts and a hash of what remains."""
    return remove_repeated_spans(read_table(spark, location, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, location, "documents")
    pieces = split_documents(docs).withColumn("ids", crc32("ids"))
    return pack_pieces(
        pieces.withColumnRenamed("ids", "ids_crc32"), compute_pool_count(docs)
    )


def repeated_paragraph_removal(spark: SparkSession, location: str) -> DataFrame:
    """Remove exact and near-duplicate paragraphs, keeping the first occurrence in the corpus."""
    return remove_repeated_paragraphs(read_table(spark, location, "documents"))


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Group documents into connected components linked by a similarity of at least 85%."""
    return group_near_duplicates(read_table(spark, location, "documents"), percent=85)
