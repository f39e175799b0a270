"""Word counts over text lines, in total and as a running count per token.

Tokens are the fields of a line split on single spaces (U+0020 only) with empty trailing fields
dropped; they are compared exactly, so case, punctuation and Unicode normal form all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import split_dropping_trailing
from sensorflow.operators.scan import BucketPlan, add_bucket, plan_buckets, running


def tokens(lines: DataFrame, value: str = "value", key: str | None = "line_id") -> DataFrame:
    """One row per token: ``(key, pos, word)`` with ``pos`` starting at 1, or ``word`` alone."""
    if key is None:
        return lines.select(F.explode(split_dropping_trailing(value, " ")).alias("word"))
    return lines.select(key, F.posexplode(split_dropping_trailing(value, " ")).alias("pos", "word")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(word, cnt)`` over all lines. Counting is partial per input partition, so frequent words
    are pre-aggregated before the shuffle."""
    return tokens(lines, value, key=None).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def document_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document's text cut into lines on ``\\n``; a trailing ``\\r`` stays in its line."""
    return docs.where(F.col(text).isNotNull()).select(F.explode(F.split(F.col(text), "\n", -1)).alias("value"))


def running_word_count(
    lines: DataFrame,
    value: str = "value",
    key: str = "line_id",
    plan: BucketPlan | None = None,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """For every token in ``(key, pos)`` order, the number of equal tokens at or before it.

    Frequent words would put most tokens in one window partition, so the count is taken per
    (word, line range) and completed with the word's total from earlier line ranges.
    """
    return running_token_count(tokens(lines, value, key), key, plan, rows_per_bucket)


def running_token_count(toks: DataFrame, key: str = "line_id", plan: BucketPlan | None = None, rows_per_bucket: int | None = None) -> DataFrame:
    """``running_word_count`` of tokens ``(key, pos, word)``."""
    if plan is None:
        plan = plan_buckets(toks, key, rows_per_bucket) if rows_per_bucket else plan_buckets(toks, key)
    b = add_bucket(toks, key, plan)
    out = running(b, ["word"], [key, "pos"], [("cnt", "count", F.lit(1))], plan)
    return out.select(key, "pos", "word", "cnt")
