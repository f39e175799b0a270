"""User-supplied aggregates over each key's rows in order, computed in parallel.

The order is cut into ranges. Each range of a key is folded on its own, row by row; the partial states are then merged
in order, a bounded number at a time, so a key with a large share of the rows costs no task more than the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import BUCKET, BucketPlan, add_bucket, plan_buckets

#: So many neighbouring partial states are merged in one step.
FAN_IN = 64
STRETCH = {"first_seq": "bigint", "last_seq": "bigint", "cnt": "bigint", "first_temp": "double", "last_temp": "double"}


class Aggregate(Protocol):
    """What the user supplies. A state is a tuple that fits ``schema``; ``merge`` gets the earlier rows' state first."""

    schema: str

    def zero(self) -> tuple: ...

    def add(self, state: tuple, row: Any) -> tuple: ...

    def merge(self, earlier: tuple, later: tuple) -> tuple: ...


def ordered_fold(
    df: DataFrame, aggregate: Aggregate, key: str = "id", order: str = "seq",
    plan: BucketPlan | None = None, rows_per_bucket: int | None = None,
) -> DataFrame:
    """``key`` and the columns of the aggregate's state after all rows of the key, in ``order``.

    ``merge`` must be associative; it need not be commutative. Rows with equal ``order`` come in any order. An
    empty table gives no rows. Nulls and NaN reach ``add`` as ``None``. The user's result is an expression over the state's columns.
    """
    if plan is None:
        plan = plan_buckets(df, order, rows_per_bucket) if rows_per_bucket else plan_buckets(df, order)
    schema = f"{key} {df.schema[key].dataType.simpleString()}, {BUCKET} bigint, {aggregate.schema}"
    names = [field.split()[0] for field in aggregate.schema.split(",")]

    def folded(step, start):
        """One state for each run of rows with the same key and range; runs may cross batches."""

        def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, state = None, None
            for batch in batches:
                done = []
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name="Row"):
                    if (row[0], row[1]) != own:
                        if own is not None:
                            done.append((*own, *state))
                        own, state = (row[0], row[1]), start()
                    state = step(state, row)
                if done:
                    yield pd.DataFrame(done, columns=[key, BUCKET, *names], dtype=object)
            if own is not None:
                yield pd.DataFrame([(*own, *state)], columns=[key, BUCKET, *names], dtype=object)

        return of

    def dealt(rows: DataFrame, by: str) -> DataFrame:
        return rows.repartition(key, "part").sortWithinPartitions(key, "part", by)

    # Field names that begin with an underscore can't be attributes of a row.
    rows = add_bucket(df, order, plan).withColumnRenamed(BUCKET, "part")
    rows = rows.select(key, "part", *[c for c in df.columns if c != key])
    states = dealt(rows, order).mapInPandas(folded(aggregate.add, aggregate.zero), schema)
    ranges = len(plan.cuts) + 1
    merged = lambda state, row: tuple(row[3:]) if state is None else aggregate.merge(state, tuple(row[3:]))
    while ranges > 1:
        ranges = -(-ranges // FAN_IN)
        near = states.select(key, F.floor(F.col(BUCKET) / FAN_IN).cast("bigint").alias("part"), F.col(BUCKET).alias("at"), *names)
        states = dealt(near, "at").mapInPandas(folded(merged, lambda: None), schema)
    return states.drop(BUCKET)


class LongestRise:
    """The longest stretch of rows without a fall in temperature, the earliest on ties.

    A stretch is ``(first seq, last seq, count, first temp, last temp)``. The state holds the first stretch, which may
    go on to the left, the last one, which may go on to the right, and the longest.
    """

    schema = ", ".join(f"{part}_{f} {kind}" for part in ("head", "tail", "best") for f, kind in STRETCH.items()) + ", stretches bigint"

    def zero(self) -> tuple:
        return (None,) * 15 + (0,)

    def add(self, state: tuple, row: Any) -> tuple:
        one = (row.seq, row.seq, 1, row.temp, row.temp)
        return self.merge(state, one * 3 + (1,))

    def merge(self, earlier: tuple, later: tuple) -> tuple:
        if not earlier[15] or not later[15]:
            return earlier if earlier[15] else later
        head, tail, best, n = earlier[:5], earlier[5:10], earlier[10:15], earlier[15]
        head2, tail2, best2, n2 = later[:5], later[5:10], later[10:15], later[15]
        if head2[3] < tail[4]:
            return (*head, *tail2, *self._longer(best, best2), n + n2)
        joined = (tail[0], head2[1], tail[2] + head2[2], tail[3], head2[4])
        return (*(joined if n == 1 else head), *(joined if n2 == 1 else tail2), *self._longer(self._longer(best, joined), best2), n + n2 - 1)

    @staticmethod
    def _longer(a: tuple, b: tuple) -> tuple:
        return min(a, b, key=lambda s: (-s[2], s[0]))


def longest_rise(df: DataFrame, key: str = "id", **kwargs) -> DataFrame:
    """``LongestRise`` of each key over ``df (seq, <key>, temp)``, in the order of ``seq``."""
    found = ordered_fold(df.select(key, "seq", "temp"), LongestRise(), key, "seq", **kwargs)
    return found.select(key, *[F.col(f"best_{f}").alias(f) for f in STRETCH])
