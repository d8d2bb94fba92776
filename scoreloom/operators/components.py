"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length and the edge count never grows. Neighbourhoods are
salted and aggregated with `min` rather than collected, so nodes of any degree are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from scoreloom.operators.windows import min_of, with_group_aggregates
from scoreloom.sources.scratch import Scratch


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for every non-root node, where `root` is the smallest node in its component.

    `edges` has two columns of the same orderable type and is treated as undirected.
    """
    scratch = Scratch(edges.sparkSession)
    pointers = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    pointers = scratch.keep(pointers.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(pointers):
        pointers = scratch.keep(_merge_roots(_jump_pointers(pointers)))
    return pointers


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to its target's smallest parent, if it has one (the large-star step)."""
    undirected = pointers.toDF("centre", "neighbour").unionByName(
        pointers.toDF("neighbour", "centre")
    )
    neighbourhoods = with_group_aggregates(
        undirected, ["centre"], "neighbour", least=min_of("neighbour")
    )
    incoming = neighbourhoods.filter(col("neighbour") > col("centre"))
    return incoming.select(
        col("neighbour").alias("node"), least("least", "centre").alias("root")
    ).distinct()


def _merge_roots(pointers: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent and point its other parents to that one (the small-star step)."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min_root = with_group_aggregates(
        pointers, ["node"], "root", least=min_of("root")
    )
    return with_min_root.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Check that every non-root node has exactly one parent and no children."""
    endpoints = pointers.select(
        posexplode(array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()
