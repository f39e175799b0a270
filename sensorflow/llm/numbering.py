"""Numbering the rows of groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def parts(spark: SparkSession) -> int:
    """In how many parts a group is numbered: as many as a shuffle has partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the row's number within its ``group``, from 0 without gaps.

    Rows of a group are spread over parts by the hash of ``order``, which should tell rows apart.
    Each part is numbered on its own and starts where the parts before it end, so a group with a
    large share of all rows costs no task more than the others. Equal rows get different numbers.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts(df.sparkSession))).cast("int"))
    before = Window.partitionBy("_group").orderBy("_before_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_before_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_group", "_before_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_before_part")))
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .drop("_part", "_group", "_before_part", "_start", "_row")
    )
