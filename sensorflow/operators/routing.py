"""Projections, filters, tagging, routing and merging of reading streams.

All of these are narrow transformations: they run inside one whole-stage-codegen span with no
shuffle, and filters on stored columns reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import split_dropping_trailing

HIGH_THRESHOLD = 30.0
HIGH, LOW = "high", "low"
MAIN, SIDE = "main", "side"
# Warning texts of the merged high/low stream, spelled as the downstream consumers expect.
HIGH_MESSAGE = "high temp waring"
LOW_MESSAGE = "low temp waring"


def line_lengths(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """``(key, len)``: the number of Unicode code points of each line."""
    return lines.select(key, F.length(value).cast("int").alias("len"))


def line_fields(lines: DataFrame, value: str = "value", key: str = "line_id", delimiter: str = ",") -> DataFrame:
    """One row ``(key, pos, field)`` per field of each line; empty trailing fields are dropped."""
    return lines.select(key, F.posexplode(split_dropping_trailing(value, delimiter)).alias("pos", "field")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "field"
    )


def with_prefix(df: DataFrame, prefix: str, col: str = "value") -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` exactly (case counts, nothing is trimmed)."""
    return df.where(F.col(col).startswith(prefix))


def equals(df: DataFrame, value, col: str = "id") -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def tag_high_low(df: DataFrame, temp: str = "temp", threshold: float = HIGH_THRESHOLD, name: str = "tag") -> DataFrame:
    """Tag each reading ``high`` when ``temp > threshold``, else ``low`` (the threshold itself is low)."""
    return df.withColumn(name, F.when(F.col(temp) > F.lit(threshold), F.lit(HIGH)).otherwise(F.lit(LOW)))


def select_tags(tagged: DataFrame, *tags: str, name: str = "tag") -> DataFrame:
    """The substream of rows carrying any of ``tags``; all tags together give every row once."""
    return tagged.where(F.col(name).isin(*tags))


def route(df: DataFrame, temp: str = "temp", threshold: float = HIGH_THRESHOLD, name: str = "route") -> DataFrame:
    """Mark readings above ``threshold`` for the main output and all others for the side output."""
    return df.withColumn(name, F.when(F.col(temp) > F.lit(threshold), F.lit(MAIN)).otherwise(F.lit(SIDE)))


def write_routes(routed: DataFrame, out_dir: str, name: str = "route", fmt: str = "parquet") -> None:
    """Write main and side outputs from a single pass, one folder per route value."""
    routed.write.mode("append").partitionBy(name).format(fmt).save(out_dir)


def merge_warnings(
    high: DataFrame,
    low: DataFrame,
    temp: str = "temp",
    high_message: str = HIGH_MESSAGE,
    low_message: str = LOW_MESSAGE,
) -> DataFrame:
    """Merge two differently shaped substreams into one warning stream.

    The high side keeps its temperature; the low side carries only the id. Rows are never
    matched, so this is a union by name with the missing column filled with null, not a join.
    """
    h = high.select("seq", "id", F.col(temp).alias("temp"), F.lit(high_message).alias("msg"))
    lo = low.select("seq", "id", F.lit(low_message).alias("msg"))
    return h.unionByName(lo, allowMissingColumns=True).select("seq", "id", "temp", "msg")


def warnings(tagged: DataFrame, temp: str = "temp", name: str = "tag") -> DataFrame:
    """``merge_warnings`` of both substreams of one tagged stream, in one pass over it."""
    high = F.col(name) == HIGH
    return tagged.select(
        "seq", "id", F.when(high, F.col(temp)).alias("temp"), F.when(high, HIGH_MESSAGE).otherwise(LOW_MESSAGE).alias("msg")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union of same-shaped streams; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
