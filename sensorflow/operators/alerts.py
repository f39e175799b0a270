"""Alerts over a sensor's readings in arrival order: sudden jumps, sustained rises, timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.scan import BUCKET, OWN, BucketPlan, add_bucket, plan_buckets, running, with_halo

JUMP_THRESHOLD = 10.0
RISE_INTERVAL_SECONDS = 10
# The rise detector's "last temperature" before any reading: the smallest positive double, so a
# first reading above zero counts as a rise and one at or below zero counts as a fall.
RISE_INITIAL_LAST = 4.9e-324


def _plan(df, order, plan, rows_per_bucket) -> BucketPlan:
    if plan is not None:
        return plan
    return plan_buckets(df, order, rows_per_bucket) if rows_per_bucket else plan_buckets(df, order)


def with_previous(df, key="id", order="seq", temp="temp", name="prev_temp", plan=None, rows_per_bucket=None) -> DataFrame:
    """Add the temperature of the key's previous row in ``order`` (null for the first)."""
    plan = _plan(df, order, plan, rows_per_bucket)
    u = with_halo(add_bucket(df, order, plan), [key], [order], 1, plan)
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    return u.withColumn(name, F.lag(temp).over(w)).where(F.col(OWN)).drop(OWN, BUCKET)


def jump_alerts(df, threshold: float = JUMP_THRESHOLD, key="id", order="seq", temp="temp", plan=None, rows_per_bucket=None) -> DataFrame:
    """``(order, id, prev_temp, temp)`` when consecutive readings differ by at least ``threshold``."""
    p = with_previous(df, key, order, temp, plan=plan, rows_per_bucket=rows_per_bucket)
    return p.where(F.abs(F.col(temp) - F.col("prev_temp")) >= F.lit(threshold)).select(order, key, "prev_temp", temp)


def rises(
    df,
    interval_seconds: int = RISE_INTERVAL_SECONDS,
    key="id",
    order="seq",
    temp="temp",
    clock="arrived",
    initial_last: float = RISE_INITIAL_LAST,
    plan=None,
    rows_per_bucket=None,
    since: str | None = None,
    previous: str | None = None,
) -> DataFrame:
    """``(id, fire_time, fall_time)``: the deadline of each run of readings without a fall that has a rise, and
    when a fall ended the run (null if none did).

    Falls cut each sensor's readings into runs (numbered by a running count of falls). A run's deadline is
    its first rise plus the interval. Each run also tells when the one before it ended, so one aggregation by run
    number finds both, and no sensor's history is gathered in one place.

    ``since`` names a column ``struct<rise: timestamp>`` by which a sensor's first row can stand for all its readings
    so far: the row has the last of them, and ``rise`` the first rise of the run that goes on. Other rows have null.
    ``previous`` names the column that ``with_previous`` added, if ``df`` has been through it.
    """
    plan = _plan(df, order, plan, rows_per_bucket)
    p = df if previous else with_previous(df, key, order, temp, plan=plan)
    last = F.coalesce(F.col(previous or "prev_temp"), F.lit(initial_last))
    own = F.col(since).isNull() if since else F.lit(True)
    rise = F.when(own & (F.col(temp) > last), F.col(clock))
    p = p.select(key, order, clock, (own & (F.col(temp) < last)).alias("_fall"), (F.coalesce(F.col(since)["rise"], rise) if since else rise).alias("_rise"))
    runs = running(add_bucket(p, order, plan), [key], [order], [("run", "count", F.when(F.col("_fall"), F.lit(1)))], plan)
    # Runs are made small where their rows lie before they are dealt out.
    parts = runs.groupBy(key, BUCKET, "run").agg(F.min("_rise").alias("_rise"), F.min(clock).alias(clock))
    # Rows without a key end no run.
    ended, nothing = F.when(F.col(key).isNotNull(), F.col(clock)), F.lit(None)
    told = parts.select(key, F.stack(F.lit(2), F.col("run"), F.col("_rise"), nothing, F.col("run") - 1, nothing, ended).alias("run", "_rise", "fall_time"))
    per_run = plan.spread(told, key, "run").groupBy(key, "run").agg(F.min("_rise").alias("_rise"), F.min("fall_time").alias("fall_time"))
    fire_time = F.col("_rise") + F.make_dt_interval(secs=F.lit(interval_seconds))
    return per_run.where(F.col("_rise").isNotNull()).select(key, fire_time.alias("fire_time"), "fall_time")


def rising_alerts(
    df,
    interval_seconds: int = RISE_INTERVAL_SECONDS,
    key="id",
    order="seq",
    temp="temp",
    clock="arrived",
    initial_last: float = RISE_INITIAL_LAST,
    plan=None,
    rows_per_bucket=None,
) -> DataFrame:
    """``(id, fire_time)`` each time a rise is followed by ``interval_seconds`` without a fall.

    A strict rise with no pending deadline sets one at ``clock + interval``; a strict fall
    clears it; an equal value does nothing. A deadline fires once, before any reading at or after
    it, and stays set until the next fall, so each run of non-falling readings alerts at most
    once; a deadline still pending at the end of input fires too.
    """
    found = rises(df, interval_seconds, key, order, temp, clock, initial_last, plan, rows_per_bucket)
    return found.where(F.col("fall_time").isNull() | (F.col("fall_time") >= F.col("fire_time"))).select(key, "fire_time")


def id_length_timers(df, key="id", order="seq", clock="arrived", delay_seconds: int = 1) -> DataFrame:
    """Per reading, the length of its key; per key, the processing-time timers it registers.

    ``kind = 'len'`` rows carry ``(seq, id, len)``; ``kind = 'timer'`` rows carry each distinct
    ``(id, fire_time)`` with ``fire_time`` the arrival time at millisecond precision plus the
    delay. Timers of one key at the same instant coincide, so they fire once.
    """
    lens = df.select(
        F.lit("len").alias("kind"), F.col(order).alias("seq"), key, F.length(key).cast("int").alias("len"),
        F.lit(None).cast("timestamp").alias("fire_time"),
    )
    fire = F.date_trunc("millisecond", F.col(clock)) + F.make_dt_interval(secs=F.lit(delay_seconds))
    timers = df.select(key, fire.alias("fire_time")).distinct().select(
        F.lit("timer").alias("kind"), F.lit(None).cast("bigint").alias("seq"), key, F.lit(None).cast("int").alias("len"), "fire_time"
    )
    return lens.unionByName(timers)
