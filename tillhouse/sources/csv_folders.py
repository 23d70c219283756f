"""Read and write directories of CSV files with a common header, using Spark's CSV data source."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.contracts import TableContract
from tillhouse.operators.conform import conform_columns
from tillhouse.sources.folders import Folders, escape_glob
from tillhouse.sources.store import create_empty_df

# Multiline CSV files are not splittable, so limit the size of output files.
MAX_RECORDS_PER_FILE = 1_000_000

# RFC 4180 quoting, with values preserved verbatim.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output round-trips via ``read_written_csv``, except empty strings."""
    return df.write.format("csv").options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )


def read_written_csv(
    spark: SparkSession, schema: StructType, *folders: str
) -> DataFrame:
    """Read ``csv_writer`` output. Empty strings become null; a header mismatch is an error."""
    reader = spark.read.schema(schema).options(**_DIALECT, lineSep="\n")
    return reader.csv([*map(escape_glob, folders)], multiLine=True, enforceSchema=False)


def scan_csv(
    spark: SparkSession, folder: str, contract: TableContract, multi_line: bool = False
) -> DataFrame:
    """Read ``<table>_*.csv`` files in ``folder`` as strings, using the contract's column names.

    This is the fast path for bulk exports: Spark splits large files, unless ``multi_line`` allows
    quoted line breaks. All files must have the same header; a mismatch fails the scan instead of
    misaligning columns. Returns an empty DataFrame if no files match.
    """
    pattern = f"{escape_glob(contract.prefix)}_*.csv"
    if not Folders(spark).glob(folder, pattern):
        return create_empty_df(spark, contract.text_schema)
    raw_df = spark.read.options(**_DIALECT).csv(
        f"{escape_glob(folder)}/{pattern}", multiLine=multi_line, enforceSchema=False
    )
    return conform_columns(raw_df, contract)
