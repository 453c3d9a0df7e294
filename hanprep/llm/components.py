"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hanprep.session import materialize


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang a node's neighbours on the least node among them and itself.

    With ``larger_only`` all neighbours count and the larger ones are hung;
    otherwise only the smaller neighbours and the node itself.
    """
    if larger_only:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    joined = near.join(least.withColumn("least", F.least("a", "least")), "a")
    if larger_only:
        hung = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))))
    return hung.filter("a > b")


def _all_hang_flat(edges: DataFrame) -> bool:
    """Whether each node hangs on one centre only, and no centre on another."""
    roles = (edges.select(F.col("a").alias("node"), F.lit(1).alias("hung"), F.lit(0).alias("holds"))
             .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("hung"), F.lit(1).alias("holds")))
             .groupBy("node").agg((F.sum("hung") + F.max("holds")).alias("roles"), F.max("hung").alias("hung")))
    return not roles.agg(F.max(F.expr("hung = 1 AND roles > 1"))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has a link with the least node it is connected to.

    ``edges`` has two columns of one orderable type; direction, repeats, links
    of a node to itself and nulls don't matter.  Returns ``node`` and
    ``component``.  Nodes are hung on ever smaller centres until each hangs on
    the least one, which takes few steps even for long chains; every step is
    stored, and no step gathers a component in one place.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .filter("a > b").distinct())
    while not _all_hang_flat(edges):
        edges = materialize(_point_to_least(_point_to_least(edges, True), False).distinct())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
