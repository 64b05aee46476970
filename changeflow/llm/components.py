"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from changeflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from (``node``, ``root``) edges with ``root < node``.

    Returns one row per non-root node, where ``root`` is the smallest node in its component.
    Every step is an aggregation or a join, so no task has to hold all the neighbours of a node.
    Each pass is materialized, so losing an executor recomputes at most one pass.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    degrees = nodes.groupBy("id").agg(
        count("*").alias("links"), F.max("is_node").alias("is_node")
    )
    return degrees.filter("is_node AND links > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, materialized so Spark can split skewed joins."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
