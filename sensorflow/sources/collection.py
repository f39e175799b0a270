"""Literal records as a DataFrame, for examples and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = "seq bigint, id string, ts bigint, temp double"


def from_rows(spark: SparkSession, rows, schema: str = READING_SCHEMA) -> DataFrame:
    """A DataFrame of the given rows with an explicit schema; nothing is inferred."""
    return spark.createDataFrame(list(rows), schema)
