"""Word-count jobs over text lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import words
from sensorflow.sources.tables import table


def word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(word, cnt)`` over all ``word_lines``."""
    return words.word_count(table(spark, base_dir, "word_lines").select("value"))


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every token in line order, the token's count so far."""
    return words.running_word_count(table(spark, base_dir, "word_lines").select("line_id", "value"))


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(word, cnt)`` over every line of every document."""
    return words.word_count(words.document_lines(table(spark, base_dir, "documents").select("text")))
