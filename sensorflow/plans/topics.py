"""Jobs over records landed from message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sinks import payloads
from sensorflow.sources import topics
from sensorflow.sources.tables import table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "topic_records")


def topic_csv_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings ``(partition, offset, id, timestamp, temp)`` from topic ``sensor``."""
    good, _ = topics.csv_readings(_records(spark, base_dir), "sensor")
    return good


def topic_text_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of topic ``testsensor`` as text, each record once."""
    return topics.text_values(topics.topic(_records(spark, base_dir), "testsensor"))


def topic_counts_index_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, count)``: the document upserted per sensor into the search index."""
    good, _ = topics.csv_readings(_records(spark, base_dir), "sensor")
    return good.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def topic_sensor6_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(partition, offset, value)``: the ``id,temp`` messages of sensor_6 for the output topic."""
    good, _ = topics.csv_readings(_records(spark, base_dir), "sensor")
    return payloads.id_temp_csv(good.where(F.col("id") == "sensor_6"))
