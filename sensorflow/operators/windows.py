"""Time windows and row windows over readings.

Event-time windows are epoch-aligned ``[s, s + size)`` ranges of ``ts`` (seconds), computed as
plain arithmetic on the stored column so the grouping key stays a bigint. Processing-time windows
use Spark's ``window`` over the arrival timestamp. Row windows go through the bucketed scans so
a busy sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.lateness import DELAY_SECONDS, window_end, with_watermark_before
from sensorflow.operators.scan import BUCKET, OWN, BucketPlan, add_bucket, plan_buckets, running, with_halo


def _plan(df, order, plan, rows_per_bucket) -> BucketPlan:
    if plan is not None:
        return plan
    return plan_buckets(df, order, rows_per_bucket) if rows_per_bucket else plan_buckets(df, order)


def tumble_min(df: DataFrame, size: int = 5, key="id", order="seq", ts="ts", temp="temp") -> DataFrame:
    """``(id, window_end, seq, ts, temp)``: the coldest reading per key and window, earliest on a tie."""
    best = F.min(F.struct(F.col(temp).alias("t"), F.col(order).alias("o"), F.col(ts).alias("ts")))
    return df.groupBy(key, window_end(ts, size).alias("window_end")).agg(best.alias("_m")).select(
        key, "window_end", F.col("_m.o").alias(order), F.col("_m.ts").alias(ts), F.col("_m.t").alias(temp)
    )


def tumble_count_avg(
    df: DataFrame, size: int = 10, delay: int | None = DELAY_SECONDS, key="id", order="seq", ts="ts", temp="temp",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """``(id, window_end, cnt, avg_temp)`` per key and event-time window.

    With a ``delay``, readings that arrive after the watermark passed their window's end are
    dropped as late, as an append-mode stream would; ``delay=None`` keeps every reading.
    """
    end = window_end(ts, size)
    if delay is not None:
        df = with_watermark_before(df, delay, order, ts, plan=plan, rows_per_bucket=rows_per_bucket)
        df = df.where(F.col("wm").isNull() | (F.col("wm") < end))
    return df.groupBy(key, end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(temp).alias("avg_temp")
    )


def proctime_tumble_count(df: DataFrame, size: str = "15 seconds", key="id", clock="arrived") -> DataFrame:
    """``(id, window_start, window_end, cnt)`` per key and processing-time window of ``clock``."""
    return df.groupBy(key, F.window(clock, size).alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"
    )


def proctime_window_counts(df: DataFrame, size: str = "15 seconds", key="id", clock="arrived") -> DataFrame:
    """``(id, window_end, cnt)`` with the window end in epoch milliseconds, as a window function
    handed the whole window would report it; computed natively, without gathering rows."""
    return df.groupBy(key, F.window(clock, size).alias("w")).agg(F.count(F.lit(1)).cast("int").alias("cnt")).select(
        key, F.unix_millis(F.col("w.end")).alias("window_end"), "cnt"
    )


def window_apply(df: DataFrame, fn, schema: str, size: str = "15 seconds", key="id", clock="arrived") -> DataFrame:
    """Hand each key's whole processing-time window to ``fn(pandas.DataFrame) -> pandas.DataFrame``.

    The frame passed to ``fn`` has the window's rows plus ``window_start`` and ``window_end``.
    This is the escape hatch for logic no built-in aggregate expresses; it runs in Arrow batches.
    """
    framed = df.withColumn("_w", F.window(clock, size)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")
    return framed.groupBy(key, "window_start", "window_end").applyInPandas(fn, schema)


def count_window_avg(
    df: DataFrame, size: int = 10, slide: int = 2, key="id", order="seq", temp="temp",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """``(seq, id, avg_temp)`` on every ``slide``-th reading of a key: the mean of its last ``size``.

    The key's readings are numbered by a running count; each numbered multiple of ``slide`` emits
    the mean over it and up to ``size - 1`` readings before it.
    """
    plan = _plan(df, order, plan, rows_per_bucket)
    b = add_bucket(df, order, plan)
    numbered = running(b, [key], [order], [("_k", "count", F.lit(1))], plan)
    u = with_halo(numbered, [key], [order], size - 1, plan)
    w = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(-(size - 1), 0)
    out = u.select(order, key, "_k", OWN, F.avg(temp).over(w).alias("avg_temp"))
    return out.where(F.col(OWN) & (F.col("_k") % F.lit(slide) == 0)).select(order, key, "avg_temp")


def over_rows_count_avg(
    df: DataFrame, preceding: int = 2, delay: int | None = DELAY_SECONDS, key="id", order="seq", ts="ts", temp="temp",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """``(seq, id, ts, cnt, avg_temp)`` over each reading and the ``preceding`` readings before it
    in event-time order ``(ts, seq)`` of the same key.

    With a ``delay``, readings at or behind the watermark are dropped first, as an event-time
    stream drops them; the frame then runs over the kept readings.
    """
    if delay is not None:
        df = with_watermark_before(df, delay, order, ts, plan=plan, rows_per_bucket=rows_per_bucket)
        df = df.where(F.col("wm").isNull() | (F.col(ts) > F.col("wm"))).drop("wm")
    ts_plan = plan_buckets(df, ts, rows_per_bucket) if rows_per_bucket else plan_buckets(df, ts)
    u = with_halo(add_bucket(df, ts, ts_plan), [key], [ts, order], preceding, ts_plan)
    w = Window.partitionBy(key, BUCKET).orderBy(ts, order).rowsBetween(-preceding, 0)
    out = u.select(order, key, ts, OWN, F.count(F.lit(1)).over(w).alias("cnt"), F.avg(temp).over(w).alias("avg_temp"))
    return out.where(F.col(OWN)).select(order, key, ts, "cnt", "avg_temp")


def with_two_before(df: DataFrame, key="id", order="seq", ts="ts", temp="temp", rows_per_bucket: int | None = None) -> DataFrame:
    """Add to each reading the one before it in event-time order of its key (``middle``) and the one before that
    (``first``), each as ``(seq, ts, temp)`` or null."""
    plan = _plan(df, ts, None, rows_per_bucket)
    u = with_halo(add_bucket(df, ts, plan), [key], [ts, order], 2, plan)
    w = Window.partitionBy(key, BUCKET).orderBy(ts, order)
    reading = F.struct(F.col(order).alias("seq"), F.col(ts).alias("ts"), F.col(temp).alias("temp"))
    out = u.select(*df.columns, OWN, F.lag(reading).over(w).alias("middle"), F.lag(reading, 2).over(w).alias("first"))
    return out.where(F.col(OWN)).drop(OWN)


def spikes(df: DataFrame, threshold: float = 10.0, key="id", temp="temp") -> DataFrame:
    """``(seq, id, ts, temp, prev_temp, next_temp)`` of each ``middle`` reading from ``with_two_before`` that lies at
    least ``threshold`` above both its neighbours, or below both."""
    before, own, after = F.col("first.temp"), F.col("middle.temp"), F.col(temp)
    # Equal infinities have no difference, so the order is asked for as well.
    above = lambda a, b: (a > b) & (a - b >= threshold)
    found = df.where((above(own, before) & above(own, after)) | (above(before, own) & above(after, own)))
    return found.select("middle.seq", key, "middle.ts", "middle.temp", before.alias("prev_temp"), after.alias("next_temp"))
