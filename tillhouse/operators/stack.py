"""Union per-table results into a single DataFrame."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.contracts import TableContract


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_table_results(
    contracts: Iterable[TableContract],
    build_result: Callable[[TableContract], DataFrame],
) -> DataFrame:
    """Union the output of ``build_result`` for each table, with ``table_name`` as the first column."""
    return union_all(
        build_result(contract).select(lit(contract.name).alias("table_name"), "*")
        for contract in contracts
    )
