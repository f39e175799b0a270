"""Streaming sources over landing folders and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import configure

READINGS_SCHEMA = "seq bigint, id string, ts bigint, temp double, arrived timestamp"
LINES_SCHEMA = "line_id bigint, origin string, value string"
WORD_LINES_SCHEMA = "line_id bigint, value string"
TOPIC_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int"
)


def landing_folder(
    spark: SparkSession, folder: str, schema: str, name_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, with an explicit schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch. Progress is
    kept in the query's checkpoint, so a restarted query resumes after the last committed file.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A stored table, a single file or a folder of files, read as a stream from its start.

    ``max_files_per_trigger`` keeps a first run over a large table from taking all of it as one micro-batch.
    Sets the session up first, since stateful processors need its state store.
    """
    # A source needs a folder or a pattern; this pattern matches the table alone.
    return landing_folder(configure(spark), f"{base_dir.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger=max_files_per_trigger)


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic in the topic record layout (needs the ``spark-sql-kafka`` package).

    The first run starts at ``starting_offsets``; afterwards the checkpoint decides where to
    resume, so no record is lost or read twice across restarts.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
