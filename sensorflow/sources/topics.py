"""Records consumed from message topics and landed in the topic record layout.

The landed table has one row per delivery: ``topic, partition, offset, key, value, timestamp,
timestampType``. A consumer may land a record twice after a retry; such copies agree on
``(topic, partition, offset)``, which identifies a record, so every reader here counts a record
once. Deduplication is a keyed aggregation (partial, then shuffled on the record key), never a
collection of a whole topic in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parse import strict_decimal, strict_integer

RECORD_KEY = ("topic", "partition", "offset")


def topic(records: DataFrame, name: str) -> DataFrame:
    """Records of one topic, each ``(partition, offset)`` once.

    Copies landed twice are identical, so keeping any one of them is exact; ``dropDuplicates``
    on the record key does that with a map-side partial aggregate.
    """
    return records.where(F.col("topic") == name).dropDuplicates(list(RECORD_KEY))


def text_values(records: DataFrame) -> DataFrame:
    """``(partition, offset, value)`` with the payload decoded from UTF-8; tombstones stay null."""
    return records.select("partition", "offset", F.col("value").cast("string").alias("value"))


def parse_csv_values(records: DataFrame) -> DataFrame:
    """Annotate records carrying ``id,timestamp,temp`` CSV payloads with parsed fields.

    Adds ``id``, ``reading_ts`` (the payload's timestamp in seconds; the record's own
    ``timestamp`` is its production time), ``temp`` and ``reason`` (null when the record parses).
    A payload needs three fields; later ones are ignored. The id is kept exactly as written,
    the timestamp must be an integer and the temperature a finite decimal, both after trimming.
    """
    text = F.col("value").cast("string")
    fields = F.split(text, ",", -1)
    n = F.size(fields)
    ts = strict_integer(F.get(fields, 1))
    temp = strict_decimal(F.get(fields, 2))
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(n < 3, F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(temp.isNull(), F.lit("bad_temp"))
    )
    return records.select(
        "*",
        F.when(n >= 1, F.get(fields, 0)).alias("id"),
        F.when(n >= 3, ts).alias("reading_ts"),
        F.when(n >= 3, temp).alias("temp"),
        reason.alias("reason"),
    )


def csv_readings(records: DataFrame, name: str = "sensor") -> tuple[DataFrame, DataFrame]:
    """Typed readings ``(partition, offset, id, timestamp, temp)`` from a CSV topic, plus rejects.

    Returns ``(readings, quarantine)``; the quarantine keeps the record coordinates, the decoded
    payload and the reason, so a bad record can be found and replayed.
    """
    parsed = parse_csv_values(topic(records, name))
    good = parsed.where(F.col("reason").isNull()).select(
        "partition", "offset", "id", F.col("reading_ts").alias("timestamp"), "temp"
    )
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value"), "reason"
    )
    return good, bad
