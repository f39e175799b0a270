"""Payloads of the sinks, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.text import number_text


def reading_text(df: DataFrame, order: str = "seq") -> DataFrame:
    """``(seq, value)`` with ``SensorReading{id='…', timeStamp=…, temperature=…}`` per reading.

    Null fields print as ``null``, as string concatenation of a missing value would.
    """
    def txt(c):
        return F.coalesce(number_text(F.col(c)) if c != "id" else F.col(c), F.lit("null"))

    value = F.concat(
        F.lit("SensorReading{id='"), txt("id"), F.lit("', timeStamp="), txt("ts"), F.lit(", temperature="), txt("temp"), F.lit("}")
    )
    return df.select(order, value.alias("value"))


def id_temp_csv(df: DataFrame, keys=("partition", "offset"), temp: str = "temp") -> DataFrame:
    """``(*keys, value)`` with ``id,temp`` as CSV text."""
    value = F.concat(F.col("id"), F.lit(","), F.coalesce(number_text(F.col(temp)), F.lit("null")))
    return df.select(*keys, value.alias("value"))


def search_documents(df: DataFrame, order: str = "seq") -> DataFrame:
    """``(seq, id, temperature, time, doc_id)``: one document per reading, fields as text.

    ``doc_id`` is a hash of ``(id, seq)``, so indexing the same reading again overwrites its
    document instead of adding a copy.
    """
    return df.select(
        order,
        "id",
        number_text(F.col("temp")).alias("temperature"),
        number_text(F.col("ts")).alias("time"),
        F.sha2(F.to_json(F.struct(F.col("id"), F.col(order))), 256).alias("doc_id"),
    )


def hash_fields(latest: DataFrame, temp: str = "temp") -> DataFrame:
    """``(id, temp_text)``: the field and text value a key-value hash stores per sensor."""
    return latest.select("id", number_text(F.col(temp)).alias("temp_text"))


def upserted_table(current: DataFrame, latest: DataFrame, key: str = "id", value: str = "temp") -> DataFrame:
    """The keyed table after an upsert: new values where ``latest`` has the key, else unchanged.

    Keys only in ``latest`` are inserted; keys only in ``current`` keep their stored value, null
    included. A full outer join on the key, shuffled on the key on both sides.
    """
    cur = current.select(key, F.col(value).alias("_old"), F.lit(True).alias("_had"))
    new = latest.select(key, F.col(value).alias("_new"), F.lit(True).alias("_upd"))
    j = cur.join(new, on=key, how="full")
    return j.select(key, F.when(F.col("_upd").isNotNull(), F.col("_new")).otherwise(F.col("_old")).alias(value))
