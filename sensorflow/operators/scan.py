"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

Running counts, running maxima, previous values and short look-back windows are naturally
written as ``Window.partitionBy(key).orderBy(seq)``. That puts a key's whole history in one task,
and one hot sensor (or one frequent word) can hold a third of all rows. The helpers here split the
order column into ranges ("buckets") and partition by ``(key, bucket)`` instead:

* ``running`` computes the in-bucket running value and adds a *carry*: the aggregate of the key's
  earlier buckets, taken from a small per-(key, bucket) table that is pre-aggregated map-side.
* ``with_halo`` copies, into each bucket, the last ``n`` rows of the key from earlier buckets, so a
  look-back frame of ``n`` rows sees exactly what it would see over the whole history.

Ranges end at quantiles of the order column, so they hold about as many rows each however its values are
spread, and no task grows with a key's size. The number of tasks follows the number of ranges, so each
one sorts about as many rows however large the input is.
When the whole input fits in one bucket, the helpers fall back to the plain window, which is the
cheapest plan for small inputs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bkt"
OWN = "_own"
DEFAULT_ROWS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class BucketPlan:
    """How an order column is cut into ranges: a value's bucket is the number of ``cuts`` up to it."""

    cuts: tuple[int, ...] = ()

    @property
    def multi(self) -> bool:
        return bool(self.cuts)

    def spread(self, df: DataFrame, *by: str) -> DataFrame:
        """``df`` dealt out by the columns ``by``, over two partitions for each range at least."""
        if not self.multi:
            return df
        # With fewer partitions than the session's own number, a later join would deal the rows out again.
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(max(usual, 2 * (len(self.cuts) + 1)), *by)


def plan_buckets(
    df: DataFrame, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_buckets: int = 1
) -> BucketPlan:
    """Cut the order column so that buckets hold about ``rows_per_bucket`` rows.

    Counts the rows and, where they need several buckets, takes approximate quantiles in a second
    pass; only these come back. Equal values share a bucket. ``min_buckets`` spreads scans without
    a key (global numbering, the watermark) over at least that many tasks.
    """
    n = df.agg(F.count(order)).first()[0]
    buckets = max(math.ceil(n / max(1, rows_per_bucket)), min(min_buckets, n))
    if buckets <= 1:
        return BucketPlan()
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(order, shares, max(10_000, 20 * buckets))).first()[0]
    return BucketPlan(tuple(sorted(set(cuts))))


def global_plan(df: DataFrame, order: str, rows_per_bucket: int | None = None, min_buckets: int = 1) -> BucketPlan:
    """Bucket plan for scans without a key.

    Below ``rows_per_bucket`` rows one task numbers everything, which is the cheapest plan;
    larger inputs are cut into ranges scanned in parallel. ``min_buckets`` forces a cut.
    """
    return plan_buckets(df, order, rows_per_bucket or DEFAULT_ROWS_PER_BUCKET, min_buckets=min_buckets)


def add_bucket(df: DataFrame, order: Column | str, plan: BucketPlan, name: str = BUCKET) -> DataFrame:
    """Add the bucket number of each row; buckets are non-decreasing in the order value."""
    if not plan.multi:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    c = (F.col(order) if isinstance(order, str) else order).cast("bigint")
    # A binary search: from the largest step down, each is taken if the cut it leads to is not above the value.
    steps = [1 << i for i in reversed(range(len(plan.cuts).bit_length()))]
    cuts = F.lit(list(plan.cuts)).cast("array<bigint>")
    further = lambda at, step: F.when(F.get(cuts, at + step - 1) <= c, at + step).otherwise(at)
    return df.withColumn(name, F.when(c.isNotNull(), F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), further)).cast("bigint"))


def _frame(part, order, end: int):
    return Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)


def _in_bucket(kind: str, expr: Column, w) -> Column:
    if kind == "count":
        return F.count(expr).over(w)
    if kind == "sum":
        return F.sum(expr).over(w)
    if kind == "max":
        return F.max(expr).over(w)
    if kind == "min":
        return F.min(expr).over(w)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _bucket_total(kind: str, expr: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[kind](expr)


def _carry_total(kind: str, col: Column, w) -> Column:
    return {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[kind](col).over(w)


def _combine(kind: str, inside: Column, carry: Column) -> Column:
    if kind == "count":
        return inside + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return F.when(inside.isNull(), carry).when(carry.isNull(), inside).otherwise(inside + carry)
    if kind == "max":
        return F.greatest(inside, carry)
    return F.least(inside, carry)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str | Column],
    aggs: list[tuple],
    plan: BucketPlan,
    bucket: str = BUCKET,
) -> DataFrame:
    """Add running aggregates per key in the given order.

    ``aggs`` holds ``(name, kind, expr)`` or ``(name, kind, expr, inclusive)`` with ``kind`` one of
    ``count``, ``sum``, ``max``, ``min``; ``expr`` may be any orderable column, structs included, so
    a running arg-max is a running ``max`` of ``struct(value, tie_breaker, payload)``. Inclusive
    aggregates cover the current row, the others only earlier rows. ``df`` must already carry the
    ``bucket`` column from ``add_bucket`` with the same plan; ``keys`` must not be null.
    """
    specs = [(a[0], a[1], F.col(a[2]) if isinstance(a[2], str) else a[2], a[3] if len(a) > 3 else True) for a in aggs]
    part = [*keys, bucket]
    w_incl = _frame(part, order, 0)
    w_excl = _frame(part, order, -1)
    inside = {name: _in_bucket(kind, e, w_incl if inc else w_excl) for name, kind, e, inc in specs}
    if not plan.multi:
        fill = {
            name: (F.coalesce(inside[name], F.lit(0)) if kind == "count" else inside[name])
            for name, kind, _, _ in specs
        }
        return df.select("*", *[fill[name].alias(name) for name, _, _, _ in specs])
    rows = plan.spread(df, *part)
    # Structs are aggregated by sorting, which needs rows in bounded partitions.
    sorts = any(isinstance(f.dataType, StructType) for f in df.select(*[e.alias(n) for n, _, e, _ in specs]).schema)
    totals = (rows if sorts else df).groupBy(*part).agg(*[_bucket_total(k, e).alias(f"_t_{n}") for n, k, e, _ in specs])
    w_carry = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(*part, *[_carry_total(k, F.col(f"_t_{n}"), w_carry).alias(f"_c_{n}") for n, k, _, _ in specs])
    joined = rows.join(carry, on=part, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(k, inside[n], F.col(f"_c_{n}")).alias(n) for n, k, _, _ in specs],
    )


def with_halo(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    n: int,
    plan: BucketPlan,
    bucket: str = BUCKET,
) -> DataFrame:
    """Rows of ``df`` flagged ``_own = true``, plus copies of earlier rows flagged false.

    Each (key, bucket) receives the last ``n`` rows of the key that precede the bucket, so any
    frame reaching at most ``n`` rows back, partitioned by ``(key, bucket)`` and ordered by
    ``order``, equals the frame over the key's whole history. Each earlier bucket contributes at
    most its own last ``n`` rows to each of the next ``n`` buckets of the key, so the copies are
    bounded by ``n * n`` per bucket, independent of key size. Filter on ``_own`` afterwards.
    """
    if not plan.multi or n <= 0:
        return df.withColumn(OWN, F.lit(True))
    part = [*keys, bucket]
    rows = plan.spread(df, *part)
    w_desc = Window.partitionBy(*part).orderBy(*[F.col(o).desc() for o in order])
    tails = rows.withColumn("_rd", F.row_number().over(w_desc)).where(F.col("_rd") <= n).drop("_rd")
    # The few rows of ``tails`` also tell in which ranges a key occurs, so ``df`` isn't read again for that.
    w_key = Window.partitionBy(*keys) if keys else Window
    tails = tails.withColumn("_bi", F.dense_rank().over(w_key.orderBy(bucket)))
    targets = [F.max(bucket).over(w_key.orderBy("_bi").rangeBetween(d, d)) for d in range(1, n + 1)]
    halo = tails.withColumn("_tb", F.array(*targets)).withColumn("_tb", F.explode("_tb")).dropna(subset=[*part, "_tb"]).select(
        *[F.col("_tb").alias(c) if c == bucket else F.col(c) for c in df.columns], F.lit(False).alias(OWN)
    )
    # Both sides are dealt out alike, so a window by ``part`` finds the rows in place and they are moved once.
    return rows.withColumn(OWN, F.lit(True)).unionByName(plan.spread(halo, *part))
