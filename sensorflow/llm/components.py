"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest neighbour.

    Links may come more than once. They are dealt by node once, for both the grouping and the join.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    both = both.repartition("u")
    least = both.groupBy("u").agg(F.min("v").alias("_m")).select(F.col("u").alias("_u"), F.least("_m", "u").alias("m"))
    joined = both.join(least, F.col("u") == F.col("_u"))
    if large:
        linked = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = joined.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
    return linked.where(F.col("u") != F.col("v"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges (u, v)``.

    Alternates large and small stars until the links no longer change; each step is one grouping and
    one join, and the number of steps grows with the logarithm of the longest chain.
    """
    edges = edges.where(F.col("u") != F.col("v")).select("u", "v").checkpoint()
    mark = None
    while True:
        edges = _star(_star(edges, True), False).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        # Spark removes the shuffle files of earlier steps once the JVM's garbage is collected, which
        # a loop over small tables would hardly bring about by itself.
        edges.sparkSession.sparkContext._jvm.System.gc()
        if now == mark:
            break
        mark = now
    own = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return own.unionByName(own.select(F.col("component").alias("node"), "component").distinct())
