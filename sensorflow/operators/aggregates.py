"""Per-sensor aggregates: totals, latest and hottest readings, and rolling maxima.

Totals use ``groupBy`` so Spark aggregates partially before the shuffle: a hot sensor costs one
partial row per input partition, not its whole history. Rolling forms, which emit a row per
reading, go through the bucketed scans of ``sensorflow.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import BUCKET, BucketPlan, add_bucket, plan_buckets, running


def count_avg(df: DataFrame, key: str = "id", temp: str = "temp", count_name: str = "cnt", avg_name: str = "avg_temp") -> DataFrame:
    """Number of readings and mean temperature per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.avg(temp).alias(avg_name))


def latest_per_key(df: DataFrame, key: str = "id", order: str = "seq", cols=("ts", "temp")) -> DataFrame:
    """The last-arrived row per key: what a last-write-wins keyed store holds at the end.

    ``order`` must be unique per key (arrival sequence). ``max_by`` with scalar values is a hash
    aggregate with a partial step, so the shuffle carries one candidate per key and input
    partition.
    """
    return df.groupBy(key).agg(
        F.max(order).alias(order), *[F.max_by(F.col(c), F.col(order)).alias(c) for c in cols]
    )


def hottest_per_key(df: DataFrame, key: str = "id", temp: str = "temp", order: str = "seq", ts: str = "ts") -> DataFrame:
    """The whole reading with the greatest temperature per key; the earliest arrival wins a tie."""
    best = F.max(F.struct(F.col(temp).alias("t"), (-F.col(order)).alias("neg"), F.col(order).alias("o"), F.col(ts).alias("ts")))
    return df.groupBy(key).agg(best.alias("_m")).select(
        key, F.col("_m.o").alias(order), F.col("_m.ts").alias(ts), F.col("_m.t").alias(temp)
    )


def _bucketed(df: DataFrame, order: str, plan: BucketPlan | None, rows_per_bucket: int | None):
    if plan is None:
        plan = plan_buckets(df, order, rows_per_bucket) if rows_per_bucket else plan_buckets(df, order)
    return add_bucket(df, order, plan), plan


def rolling_max_reading(
    df: DataFrame, key: str = "id", order: str = "seq", plan: BucketPlan | None = None, rows_per_bucket: int | None = None
) -> DataFrame:
    """For every reading, the key's hottest reading so far with that reading's own timestamp.

    Output ``(seq, id, max_ts, max_temp)``; among equal temperatures the earliest arrival wins.
    """
    b, plan = _bucketed(df, order, plan, rows_per_bucket)
    best = F.struct(F.col("temp").alias("t"), (-F.col(order)).alias("neg"), F.col("ts").alias("ts"))
    out = running(b, [key], [order], [("_best", "max", best)], plan)
    return out.select(order, key, F.col("_best.ts").alias("max_ts"), F.col("_best.t").alias("max_temp"))


def rolling_reduce_max(
    df: DataFrame, key: str = "id", order: str = "seq", plan: BucketPlan | None = None, rows_per_bucket: int | None = None
) -> DataFrame:
    """For every reading, its own timestamp with the highest temperature the key has seen so far."""
    b, plan = _bucketed(df, order, plan, rows_per_bucket)
    out = running(b, [key], [order], [("max_temp", "max", F.col("temp"))], plan)
    return out.select(order, key, "ts", "max_temp")


def running_count(
    df: DataFrame,
    keys: list[str],
    order: str = "seq",
    name: str = "n",
    plan: BucketPlan | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Number of rows with the same keys at or before each row; ``keys=[]`` numbers globally."""
    b, plan = _bucketed(df, order, plan, rows_per_bucket)
    return running(b, keys, [order], [(name, "count", F.lit(1))], plan).drop(BUCKET)
