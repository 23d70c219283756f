"""Serialize and store invoice lines as JSON messages, using a topic's ``value`` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType

from tillhouse.contracts.retail import TRANSACTIONS
from tillhouse.plans.exports import raw_sale_day
from tillhouse.streaming.runner import StreamSettings

# Corrupt record column: preserves the text of any message that is not a JSON object.
UNPARSED_COLUMN = "unparsed_message"


def encode_messages(lines_df: DataFrame) -> DataFrame:
    """Encode each raw invoice line's business columns as a JSON object of strings, omitting nulls."""
    return lines_df.select(to_json(struct(*TRANSACTIONS.columns)).alias("value"))


def store_messages(
    messages_df: DataFrame, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each message exactly once to Parquet, partitioned by ``sale_day`` (which may be null).

    ``value`` may be a string or binary, as from a Kafka source. Rows are not repartitioned by day:
    nearly all messages on a live topic are from today, so the skew would leave one task writing them.
    """
    schema = TRANSACTIONS.text_schema.add(UNPARSED_COLUMN, StringType())
    json_text = col("value").cast("string")
    parsed_line = from_json(
        json_text, schema, {"columnNameOfCorruptRecord": UNPARSED_COLUMN}
    )
    lines_df = messages_df.select(parsed_line.alias("line")).select("line.*")
    writer = lines_df.withColumn("sale_day", raw_sale_day()).writeStream.format(
        "parquet"
    )
    return settings.start(
        lines_df.sparkSession, writer.partitionBy("sale_day").option("path", path)
    )


def read_stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the invoice lines committed by ``store_messages``, with ``sale_day`` as the first column."""
    schema = TRANSACTIONS.text_schema.add(UNPARSED_COLUMN, StringType()).add(
        "sale_day", DateType()
    )
    stored_df = spark.read.schema(schema).parquet(path)
    return stored_df.select("sale_day", *TRANSACTIONS.columns, UNPARSED_COLUMN)
