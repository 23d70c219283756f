"""Tables for external tools, each stored as a plain Parquet folder at a stable path."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import escape_glob


class PlainTables:
    """Plain Parquet tables under ``location``. A table cannot be read during an overwrite."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        df.write.parquet(f"{self._location}/{name}", mode="overwrite")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(escape_glob(f"{self._location}/{name}"))
