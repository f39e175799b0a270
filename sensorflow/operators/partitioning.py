"""Explicit redistribution of readings, and per-task processing with setup and teardown.

Each redistribution returns the rows unchanged plus ``part``: the partition that holds the row afterwards,
read with ``spark_partition_id()`` right after the exchange. ``single`` only numbers the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def by_key(df: DataFrame, key: str = "id", partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``key``: all rows of a key share one partition."""
    return _with_part(df.repartition(partitions, key) if partitions else df.repartition(key))


def shuffled(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin redistribution: partitions differ in size by at most one row per input
    partition, whatever the keys."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return _with_part(df.repartition(n))


def single(df: DataFrame) -> DataFrame:
    """Everything in one logical partition, number 0. The rows stay where they are, so no task has to
    take them all."""
    return df.withColumn("part", F.lit(0))


def map_with_setup(
    df: DataFrame,
    schema: str,
    fn: Callable[[pd.DataFrame, dict], pd.DataFrame],
    setup: Callable[[int], dict] | None = None,
    teardown: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Run ``fn`` over each task's rows with per-task ``setup`` before the first row and
    ``teardown`` after the last.

    ``setup(task_index)`` returns a context (for example a client connection) that every call of
    ``fn(batch, context)`` receives; ``teardown(context)`` runs even when ``fn`` fails. Rows move
    in Arrow batches.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = ctx.partitionId() if ctx is not None else 0
        context = setup(task) if setup else {"task": task}
        context.setdefault("task", task)
        try:
            for batch in batches:
                yield fn(batch, context)
        finally:
            if teardown:
                teardown(context)

    return df.mapInPandas(run, schema)


def task_index(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """``(seq, id, task)``: each row with the index of the parallel task that processed it."""

    def tag(batch: pd.DataFrame, context: dict) -> pd.DataFrame:
        return pd.DataFrame({order: batch[order], key: batch[key], "task": context["task"]}).astype({"task": "int32"})

    return map_with_setup(df.select(order, key), f"{order} bigint, {key} string, task int", tag)
