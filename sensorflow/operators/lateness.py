"""Event time, watermarks and late data, as deterministic batch operators.

The watermark seen by a reading is the largest event time among all earlier readings (of any
sensor, by arrival order ``seq``) minus the tolerated disorder. A reading whose window has ended
by then is late; within the allowed lateness it updates and re-fires its window, beyond it the
reading goes to a late side output and changes nothing.

The watermark is a global running maximum. It is computed in two levels (per range of ``seq``,
then a running maximum over the small per-range table), never with one unpartitioned window over
the readings. Window firings are derived set-wise from the statuses, without replaying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import BUCKET, BucketPlan, add_bucket, global_plan, plan_buckets, running
from sensorflow.session import cut_lineage

WINDOW_SECONDS = 5
DELAY_SECONDS = 2
LATENESS_SECONDS = 60
ON_TIME, LATE_UPDATE, TOO_LATE = "on_time", "late_update", "too_late"


def window_end(ts: Column | str, size: int) -> Column:
    """End of the epoch-aligned window ``[s, s + size)`` holding ``ts`` (seconds).

    At the ends of the bigint range, where there is no such number, the nearest one.
    """
    c = (F.col(ts) if isinstance(ts, str) else ts).cast("bigint")
    start = F.coalesce(F.try_subtract(c, F.pmod(c, F.lit(size))), F.lit(-(1 << 63)))
    return F.when(c.isNotNull(), F.coalesce(F.try_add(start, F.lit(size)), F.lit((1 << 63) - 1)))


def with_rowtime(df: DataFrame, ts: str = "ts", name: str = "rt") -> DataFrame:
    """Expose event time as a timestamp column (``ts`` is epoch seconds; the session is UTC)."""
    return df.withColumn(name, F.timestamp_seconds(F.col(ts)))


def with_proctime(df: DataFrame, name: str = "pt", recorded: str | None = None) -> DataFrame:
    """Expose processing time as a column: a recorded arrival column when replaying, otherwise
    the micro-batch's current time."""
    return df.withColumn(name, F.col(recorded) if recorded else F.current_timestamp())


def _plan(df, order, plan, rows_per_bucket) -> BucketPlan:
    if plan is not None:
        return plan
    return global_plan(df, order, rows_per_bucket)


def with_watermark_before(
    df: DataFrame, delay: int = DELAY_SECONDS, order: str = "seq", ts: str = "ts", name: str = "wm",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``wm``: the largest ``ts`` among rows of lower ``order``, minus ``delay`` (null for the first)."""
    plan = _plan(df, order, plan, rows_per_bucket)
    out = running(add_bucket(df, order, plan), [], [order], [("_maxts", "max", F.col(ts), False)], plan)
    return out.withColumn(name, F.when(F.col("_maxts").isNotNull(), F.coalesce(F.try_subtract("_maxts", F.lit(delay)), F.lit(-(1 << 63))))).drop("_maxts", BUCKET)


def late_status(
    df: DataFrame, size: int = WINDOW_SECONDS, delay: int = DELAY_SECONDS, lateness: int = LATENESS_SECONDS,
    order: str = "seq", ts: str = "ts", plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add ``window_end``, ``wm`` and ``status`` (on_time, late_update or too_late) to each reading."""
    w = with_watermark_before(df, delay, order, ts, plan=plan, rows_per_bucket=rows_per_bucket)
    end = window_end(ts, size)
    wm = F.col("wm")
    status = (
        F.when(wm.isNull() | (wm < F.col("window_end")), F.lit(ON_TIME))
        .when(F.coalesce(wm < F.try_add("window_end", F.lit(lateness)), F.lit(True)), F.lit(LATE_UPDATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return w.withColumn("window_end", end).withColumn("status", status)


def too_late(df: DataFrame, **kwargs) -> DataFrame:
    """Readings whose window expired beyond the allowed lateness: the late side output."""
    return late_status(df, **kwargs).where(F.col("status") == TOO_LATE)


def first_reaching(df: DataFrame, thresholds: DataFrame, order: str = "seq", ts: str = "ts",
                   rows_per_bucket: int | None = None) -> DataFrame:
    """For each threshold ``q`` in ``thresholds(q)``, the lowest ``order`` among rows with ``ts >= q``.

    That row is the first arrival that lifts the running maximum of ``ts`` to ``q`` or beyond.
    Rows are reduced to one per distinct ``ts`` and merged with the thresholds into one table
    sorted by descending value, where a running minimum answers every threshold at once.
    """
    per_ts = df.groupBy(F.col(ts).alias("v")).agg(F.min(order).alias("s")).withColumn("_q", F.lit(1))
    qs = thresholds.select(F.col("q").alias("v")).distinct().select("v", F.lit(None).cast("bigint").alias("s"), F.lit(2).alias("_q"))
    both = per_ts.unionByName(qs).withColumn("_nv", F.bitwise_not("v"))
    plan = global_plan(both, "_nv", rows_per_bucket)
    out = running(add_bucket(both, "_nv", plan), [], ["_nv", "_q"], [("_first", "min", F.col("s"))], plan)
    return out.where(F.col("_q") == 2).select(F.col("v").alias("q"), F.col("_first").alias("first_seq"))


def window_firings(
    df: DataFrame, size: int = WINDOW_SECONDS, delay: int = DELAY_SECONDS, lateness: int = LATENESS_SECONDS,
    key: str = "id", order: str = "seq", ts: str = "ts", temp: str = "temp",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None, materialize: bool = True,
) -> DataFrame:
    """Every firing of per-key coldest-reading windows under a watermark and allowed lateness.

    Returns ``(trigger_seq, id, window_end, seq, ts, temp)`` where ``seq, ts, temp`` is the
    window's coldest reading at the firing (lowest ``seq`` among equal temperatures).

    * A window with on-time readings fires once when the first reading lifts the running maximum
      of ``ts`` to ``end + delay``; that reading's ``seq`` is the trigger. If none does, it
      fires at the end of input with a null trigger. Either way it holds exactly its on-time
      readings, since every on-time reading arrives before that point.
    * Every late_update reading joins its window and re-fires it at once; the window then holds
      its on-time readings and the late updates that arrived so far, so the coldest reading is a
      running minimum per window in arrival order.
    * Too-late readings fire nothing.

    With ``materialize`` the classified readings are checkpointed once, since three derived
    tables read them.
    """
    plan = _plan(df, order, plan, rows_per_bucket)
    s = late_status(df, size, delay, lateness, order, ts, plan=plan)
    if materialize:
        s = cut_lineage(df.sparkSession, s)
    return _firings(s, delay, key, order, ts, temp, plan, rows_per_bucket)


def _firings(s: DataFrame, delay: int, key: str, order: str, ts: str, temp: str, plan: BucketPlan,
             rows_per_bucket: int | None) -> DataFrame:
    best = F.struct(F.col(temp).alias("t"), F.col(order).alias("o"), F.col(ts).alias("ts"))
    on_time = s.where(F.col("status") == ON_TIME)
    regular = on_time.groupBy(key, "window_end").agg(F.min(best).alias("_m"))
    # Null where no time can reach it: such a window fires at the end of input.
    reached = F.try_add("window_end", F.lit(delay))
    ends = regular.select(reached.alias("q")).where(F.col("q").isNotNull())
    triggers = first_reaching(s, ends, order, ts, rows_per_bucket)
    regular = regular.withColumn("q", reached).join(triggers, on="q", how="left").select(
        F.col("first_seq").alias("trigger_seq"), key, "window_end",
        F.col("_m.o").alias(order), F.col("_m.ts").alias(ts), F.col("_m.t").alias(temp),
    )
    members = add_bucket(s.where(F.col("status") != TOO_LATE), order, plan)
    late = running(members, [key, "window_end"], [order], [("_m", "min", best)], plan).where(
        F.col("status") == LATE_UPDATE
    ).select(
        F.col(order).alias("trigger_seq"), key, "window_end",
        F.col("_m.o").alias(order), F.col("_m.ts").alias(ts), F.col("_m.t").alias(temp),
    )
    return regular.unionByName(late)


def late_job_output(
    df: DataFrame, size: int = WINDOW_SECONDS, delay: int = DELAY_SECONDS, lateness: int = LATENESS_SECONDS,
    order: str = "seq", plan: BucketPlan | None = None, rows_per_bucket: int | None = None, materialize: bool = True,
) -> DataFrame:
    """The whole event-time job's output: firings (``kind = 'fire'``) and late readings (``'late'``).

    Columns ``kind, trigger_seq, id, window_end, ts, temp``; late rows carry the reading itself
    with its own ``order`` value as the trigger. Readings are classified once and both outputs
    are derived from that table.
    """
    plan = _plan(df, order, plan, rows_per_bucket)
    s = late_status(df, size, delay, lateness, order, "ts", plan=plan)
    if materialize:
        s = cut_lineage(df.sparkSession, s)
    fires = _firings(s, delay, "id", order, "ts", "temp", plan, rows_per_bucket).select(
        F.lit("fire").alias("kind"), "trigger_seq", "id", "window_end", "ts", "temp"
    )
    late = s.where(F.col("status") == TOO_LATE).select(
        F.lit("late").alias("kind"), F.col(order).alias("trigger_seq"), "id", "window_end", "ts", "temp"
    )
    return fires.unionByName(late)


def window_corrections(
    df: DataFrame, size: int = WINDOW_SECONDS, delay: int = DELAY_SECONDS, lateness: int = LATENESS_SECONDS,
    key: str = "id", order: str = "seq", ts: str = "ts", temp: str = "temp", **kwargs,
) -> DataFrame:
    """The coldest-reading windows whose published result is wrong or missing, since readings came too late.

    One aggregation finds both the coldest of the readings in time and the coldest of all. Returns ``id``,
    ``window_end``, the published ``old_temp`` (null if none was) and the true ``seq, ts, temp``.
    """
    s = late_status(df, size, delay, lateness, order, ts, **kwargs)
    best = F.struct(F.col(temp).alias("t"), F.col(order).alias("o"), F.col(ts).alias("ts"))
    found = s.groupBy(key, "window_end").agg(F.min(F.when(F.col("status") != TOO_LATE, best)).alias("_old"), F.min(best).alias("_new"))
    wrong = found.where(~F.col("_old.o").eqNullSafe(F.col("_new.o")))
    return wrong.select(key, "window_end", F.col("_old.t").alias("old_temp"), F.col("_new.o").alias(order), F.col("_new.ts").alias(ts), F.col("_new.t").alias(temp))


def lag_report(df: DataFrame, order: str = "seq", ts: str = "ts", rows_per_bucket: int | None = None) -> DataFrame:
    """``(lag, cnt, share_within)``: how many readings arrive so many seconds behind the largest event time before
    them, and the share of all readings that a watermark delay of as many seconds would keep.

    A lag beyond the bigint range counts as its largest number. The counts per lag are written once; their
    running sum goes by ranges of lags.
    """
    seen = with_watermark_before(df, 0, order, ts, rows_per_bucket=rows_per_bucket)
    lag = F.when(F.col("wm") > F.col(ts), F.coalesce(F.try_subtract("wm", ts), F.lit((1 << 63) - 1))).otherwise(F.lit(0)).cast("bigint")
    counts = cut_lineage(df.sparkSession, seen.groupBy(lag.alias("lag")).agg(F.count(F.lit(1)).alias("cnt")), "lags")
    total = counts.agg(F.sum("cnt")).first()[0]
    plan = global_plan(counts, "lag", rows_per_bucket)
    summed = running(add_bucket(counts, "lag", plan), [], ["lag"], [("upto", "sum", "cnt")], plan)
    return summed.select("lag", "cnt", (F.col("upto") / F.lit(total).cast("bigint")).alias("share_within"))
