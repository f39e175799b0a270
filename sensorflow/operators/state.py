"""Keyed and global running state over readings in arrival order.

Each function is the batch form of a stateful stream operator: what the operator would emit
after seeing the readings one by one in ``seq`` order. The per-key forms use the bucketed scans
of ``sensorflow.operators.scan`` so a hot sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.routing import HIGH_THRESHOLD
from sensorflow.operators.scan import BUCKET, OWN, BucketPlan, add_bucket, global_plan, plan_buckets, running, with_halo
from sensorflow.sources.tables import is_valid


def _plan(df: DataFrame, order: str, plan: BucketPlan | None, rows_per_bucket: int | None) -> BucketPlan:
    if plan is not None:
        return plan
    return plan_buckets(df, order, rows_per_bucket) if rows_per_bucket else plan_buckets(df, order)


def keyed_running_count(df, key="id", order="seq", plan=None, rows_per_bucket=None) -> DataFrame:
    """``(seq, id, n)``: how many rows the key has sent up to and including this one."""
    plan = _plan(df, order, plan, rows_per_bucket)
    out = running(add_bucket(df, order, plan), [key], [order], [("n", "count", F.lit(1))], plan)
    return out.select(order, key, "n")


def global_running_count(df, order="seq", plan=None, rows_per_bucket=None) -> DataFrame:
    """``(seq, id, n)``: the row's position in overall arrival order, 1, 2, 3 … without gaps.

    The order range is cut into buckets; each bucket is numbered on its own and shifted by the
    number of rows in earlier buckets, taken from a table with one row per bucket.
    """
    plan = plan if plan is not None else global_plan(df, order, rows_per_bucket)
    out = running(add_bucket(df, order, plan), [], [order], [("n", "count", F.lit(1))], plan)
    return out.select(order, "id", "n")


def recent_history(df, n: int = 3, key="id", order="seq", temp="temp", plan=None, rows_per_bucket=None) -> DataFrame:
    """``(seq, id, temp, history)``: the temperatures of the key's previous ``n`` readings, oldest first."""
    plan = _plan(df, order, plan, rows_per_bucket)
    u = with_halo(add_bucket(df, order, plan), [key], [order], n, plan)
    w = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(-n, -1)
    hist = F.collect_list(F.struct(F.col(order).alias("o"), F.col(temp).alias("t"))).over(w)
    return u.select(
        order, key, temp, F.transform(F.array_sort(hist), lambda s: s["t"]).alias("history"), OWN
    ).where(F.col(OWN)).drop(OWN)


def latest_attribute_map(
    df, key="id", order="seq", temp="temp", threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Per sensor, a map from temperature band to the latest temperature seen in that band.

    Each reading writes the entry of its band (``high`` above ``threshold``, else ``low``),
    overwriting what an earlier reading of that band wrote; the map is the state after all
    readings. Entries are found per (sensor, band) with a partial aggregate, so the map holds at
    most one entry per band and never collects a sensor's history.
    """
    band = F.when(F.col(temp) > F.lit(threshold), F.lit("high")).otherwise(F.lit("low"))
    last = df.groupBy(key, band.alias("band")).agg(F.max(F.struct(F.col(order).alias("o"), F.col(temp).alias("t"))).alias("_m"))
    return last.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("band", F.col("_m.t").alias("t"))))).alias("latest"),
        F.max("_m.o").alias("last_seq"),
    )


def resettable_running_reduce(df, key="id", order="seq", temp="temp", plan=None, rows_per_bucket=None) -> DataFrame:
    """Fold readings into a per-sensor running state that an unreadable reading clears.

    A reading without a usable temperature (null or NaN) or time resets the sensor's state. For
    every usable reading the output gives the fold since the last reset: ``segment`` (how many
    resets came before), ``cnt``, ``max_temp`` and ``sum_temp``. Segments are numbered by a
    running count of resets, then folded per (sensor, segment) with the bucketed scan.
    """
    plan = _plan(df, order, plan, rows_per_bucket)
    b = add_bucket(df.withColumn("_ok", is_valid("ts", temp)), order, plan)
    seg = running(b, [key], [order], [("segment", "count", F.when(~F.col("_ok"), F.lit(1)))], plan)
    kept = seg.where(F.col("_ok"))
    out = running(
        kept,
        [key, "segment"],
        [order],
        [("cnt", "count", F.lit(1)), ("max_temp", "max", F.col(temp)), ("sum_temp", "sum", F.col(temp))],
        plan,
    )
    return out.select(order, key, "segment", "cnt", "max_temp", "sum_temp")
