"""Changelogs of continuously updated aggregates.

A retract changelog replays how a keyed aggregate evolved: the key's first result is added; each
later change retracts the previous row and adds the new one. In batch form the previous and new
values of every change come from inclusive and exclusive running aggregates in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import BucketPlan, add_bucket, plan_buckets, running


def retract_count_avg(
    df: DataFrame, key: str = "id", order: str = "seq", temp: str = "temp",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """``(seq, add, id, cnt, avg_temp)``: the count-and-mean changelog per key.

    The first reading of a key gives one ``add = true`` row; every later reading gives an
    ``add = false`` row with the previous count and mean and an ``add = true`` row with the new
    ones, both stamped with the reading's ``seq``.
    """
    if plan is None:
        plan = plan_buckets(df, order, rows_per_bucket) if rows_per_bucket else plan_buckets(df, order)
    aggs = [
        ("_n", "count", F.lit(1)),
        ("_sum", "sum", F.col(temp)),
        ("_sum_before", "sum", F.col(temp), False),
    ]
    r = running(add_bucket(df, order, plan), [key], [order], aggs, plan)
    new = F.struct(F.lit(True).alias("add"), F.col("_n").alias("cnt"), (F.col("_sum") / F.col("_n")).alias("avg_temp"))
    old = F.struct(
        F.lit(False).alias("add"), (F.col("_n") - 1).alias("cnt"), (F.col("_sum_before") / (F.col("_n") - 1)).alias("avg_temp")
    )
    rows = F.when(F.col("_n") == 1, F.array(new)).otherwise(F.array(old, new))
    return r.select(order, key, F.explode(rows).alias("_r")).select(
        order, F.col("_r.add").alias("add"), key, F.col("_r.cnt").cast("bigint").alias("cnt"), F.col("_r.avg_temp").alias("avg_temp")
    )
