"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long paths shrink geometrically with each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from chartlake.operators.skew import with_group_aggregates
from chartlake.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` in an edge list to ``root``, its component's smallest node."""
    edges_df = materialize(
        df.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "node", "root", "root", "node").alias("hub", "neighbour")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges_df), ["hub"], "neighbour", lowest=F.min("neighbour")
    )
    return neighbours_df.where(col("neighbour") > col("hub")).select(
        col("neighbour").alias("node"), least("hub", "lowest").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges_df, ["node"], "root", lowest=F.min("root")
    )
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return neighbours_df.select(
        src_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("hub")
        .agg(
            count("*").alias("degree"),
            F.max(col("neighbour") < col("hub")).alias("linked"),
        )
    )
    return degrees_df.where(col("linked") & (col("degree") > 1)).isEmpty()
