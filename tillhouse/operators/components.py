"""Find connected components of ids that are transitively linked by shared values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tillhouse.operators.joins import join_on_keys
from tillhouse.session import checkpointed


def build_star_edges(
    members: DataFrame, group_key: Sequence[str], id_column: str
) -> DataFrame:
    """Build ``(node, root)`` edges from each member of a group to the group's minimum id.

    A star gives the same connectivity as all pairs, with only one edge per member.
    """
    roots = (
        members.groupBy(*group_key)
        .agg(F.min(id_column).alias("root"), F.max(id_column).alias("_last"))
        .filter(col("root") < col("_last"))
    )
    return (
        join_on_keys(members, roots, group_key)
        .select(col(id_column).alias("node"), "root")
        .filter(col("node") > col("root"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum id in its component; that id itself gets no row.

    ``edges`` has columns ``node`` and ``root``, with ``node > root``. Implements the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
    iteration halves long paths, and the edge count never exceeds that of the input.
    """
    edges = checkpointed(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(_large_star(edges)))
    return edges


def with_cluster(df: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size``; an id without edges forms a singleton cluster."""
    sizes = roots.groupBy(col("root").alias("cluster_id")).agg(
        count("*").alias("_others")
    )
    labeled = df.join(
        roots.withColumnRenamed("node", id_column), id_column, "left"
    ).withColumn("cluster_id", coalesce("root", id_column))
    size = coalesce("_others", lit(0)) + 1
    return join_on_keys(labeled, sizes, ["cluster_id"], "left").select(
        *df.columns, "cluster_id", size.alias("cluster_size")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum parent, if the root has one."""
    parents = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("_parent")
    )
    return join_on_keys(edges, parents, ["root"], "left").select(
        "node", coalesce("_parent", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("root").alias("_least"))
    source_node = when(col("root") == col("_least"), col("node")).otherwise(col("root"))
    return (
        join_on_keys(edges, min_parents, ["node"])
        .select(source_node.alias("node"), col("_least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("first_end"), count("*").alias("degree")
    )
    return degrees.filter((col("first_end") == 0) & (col("degree") > 1)).isEmpty()
