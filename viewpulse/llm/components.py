"""Connected components by hanging nodes from ever smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.llm.batches import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Hang each ``a`` and all its ``b`` from the smallest ``b``; repeated edges go."""
    near = Window.partitionBy("a").orderBy("b")
    seen = edges.select("a", "b", F.first("b").over(near).alias("m"), F.lag("b").over(near).alias("before"))
    return seen.where("before IS NULL OR before != b").selectExpr("IF(b = m, a, b) AS a", "m AS b")


def _only_stars(edges: DataFrame) -> bool:
    """Whether each ``a`` has one edge and no ``b`` hangs from another node."""
    ends = edges.select(F.explode(F.expr("array(struct(a AS node, 1 AS up), struct(b AS node, 0 AS up))")).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("ends"))
    return nodes.where("up > 1 OR up = 1 AND ends > 1").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has columns ``a`` and ``b``.  Each round moves every edge's
    smaller end up to the smallest node that end hangs from, which halves the
    way to the root, and joins trees that share a node.  It ends as soon as
    only stars are left.  Roots and isolated nodes are not returned.
    """
    edges = stored(_hang(edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")), "edges")
    while not _only_stars(edges):
        above = edges.groupBy("a").agg(F.min("b").alias("above")).withColumnRenamed("a", "b")
        edges = stored(_hang(edges.join(above, "b", "left").selectExpr("a", "coalesce(above, b) AS b")), "edges")
    return edges.selectExpr("a AS node", "b AS root")
