"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Every stage except the last preserves its input columns, including any extra ones.
Null and duplicate IDs are handled by ``deduplicate_by_id``, null text is treated as empty, and
empty input produces empty output. See each operator's docstring for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length

from tillhouse.llm.contamination import find_contamination
from tillhouse.llm.corpus import deduplicate_by_id, read_table, exclude_by_ids
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.repeats import remove_repeated_spans
from tillhouse.session import checkpointed, new_shared_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, evaluate_quality(docs).filter("not kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Documents with no words are all kept."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(docs, group_near_duplicates(docs).filter("not kept"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans, recompute ``n_chars``, and drop documents that become empty."""
    docs = deduplicate_by_id(docs)
    cleaned_df = (
        remove_repeated_spans(docs)
        .filter(~exists("spans", lambda span: span.stop - span.start == col("n_bytes")))
        .select("doc_id", "text", length("text").cast("long").alias("n_chars"))
    )
    return (
        docs.drop("text", "n_chars")
        .join(cleaned_df, "doc_id")
        .to(docs.schema.toNullable())
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    docs = deduplicate_by_id(docs)
    return _drop_rejected(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs, sequence and offset."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", cut_repeated_spans),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return exclude_by_ids(docs, checkpointed(rejected_df.select("doc_id")))
