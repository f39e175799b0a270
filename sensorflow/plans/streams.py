"""Streaming jobs run over the stored tables.

Each job reads a table as a stream from its start, runs to the end of the available input with
an ``availableNow`` trigger, and keeps checkpoint and output in the folder ``work``. Called again
with the same folder, it goes on where it stopped; without one it starts in a fresh folder below the
session's ``spark.checkpoint.dir``. The returned DataFrame reads back what the job committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import work_dir
from sensorflow.sources.lines import parse_lines
from sensorflow.sources.tables import table
from sensorflow.sinks import folder_store
from sensorflow.streaming import event_order, jobs, stores
from sensorflow.streaming.keyed_table import KeyedTable
from sensorflow.streaming.sources import LINES_SCHEMA, READINGS_SCHEMA, TOPIC_SCHEMA, WORD_LINES_SCHEMA, table_stream
from sensorflow.operators.words import tokens


def restartable_sensor_counts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Readings per sensor from a checkpointed streaming count."""
    work = work or work_dir(spark, "sensor_counts")
    stream = table_stream(spark, base_dir, "readings", READINGS_SCHEMA)
    jobs.run_available(jobs.start_sensor_counts, stream, f"{work}/out", f"{work}/checkpoint")
    return jobs.final_counts(spark, f"{work}/out")


def stream_ingest_reading_lines(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Typed readings from a checkpointed streaming ingestion of the raw lines."""
    work = work or work_dir(spark, "line_ingest")
    stream = table_stream(spark, base_dir, "reading_lines", LINES_SCHEMA)
    jobs.run_available(jobs.start_line_ingest, stream, f"{work}/out", f"{work}/checkpoint")
    return jobs.ingested_readings(spark, f"{work}/out")


def micro_batch_late_windows(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """``(batch_id, id, window_end, seq, ts, temp)``: coldest-reading window updates per micro-batch."""
    work = work or work_dir(spark, "late_windows")
    stream = table_stream(spark, base_dir, "readings", READINGS_SCHEMA)
    jobs.run_available(jobs.start_late_windows, stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("batch_id", "id", "window_end", "seq", "ts", "temp")


def topic_text_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Records of topic ``testsensor`` as text, consumed as a checkpointed stream, copies removed."""
    work = work or work_dir(spark, "topic_text")
    stream = table_stream(spark, base_dir, "topic_records", TOPIC_SCHEMA)
    jobs.run_available(jobs.start_topic_text, stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("partition", "offset", "value")


def word_count_running_stream(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Running word counts from a stream of lines, with per-word counts in checkpointed state."""
    work = work or work_dir(spark, "running_words")
    lines = table_stream(spark, base_dir, "word_lines", WORD_LINES_SCHEMA)
    jobs.run_available(jobs.start_running_word_count, tokens(lines), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("line_id", "pos", "word", "cnt")


def lines_jump_alerts_upsert(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """End to end over the raw lines: ingest with quarantine, jump alerts, and the table upsert.

    Three checkpointed queries share the line stream: the file-sink ingestion (readings and
    quarantine), per-sensor jump alerts in arrival order, and the keyed upsert of ``sensor_temp``.
    Returns the alerts; ``lines_upserted_table`` reads the upserted table from the same ``work``.
    """
    work = work or work_dir(spark, "lines_pipeline")
    lines = table_stream(spark, base_dir, "reading_lines", LINES_SCHEMA)
    good = parse_lines(lines).where(F.col("reason").isNull()).select("line_id", "id", "ts", "temp")
    initial = table(spark, base_dir, "sensor_temp").select("id", "temp")
    queries = [
        jobs.start_line_ingest(lines, f"{work}/ingest", f"{work}/ck_ingest"),
        jobs.start_jump_alerts(good, f"{work}/alerts", f"{work}/ck_alerts", order="line_id"),
        jobs.start_latest_upsert(good, f"{work}/sensor_temp", f"{work}/ck_upsert", order="line_id", initial=initial),
    ]
    for q in queries:
        jobs.wait_until_done(q)
    return spark.read.parquet(f"{work}/alerts").select("line_id", "id", "prev_temp", "temp")


def lines_upserted_table(spark: SparkSession, work: str) -> DataFrame:
    """``sensor_temp`` as the last run of ``lines_jump_alerts_upsert`` left it."""
    return KeyedTable(spark, f"{work}/sensor_temp", ["id"]).rows().select("id", "temp")


def topic_counts_index_upsert(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """``(id, count)`` documents of the search index, from a checkpointed count over topic ``sensor``."""
    work = work or work_dir(spark, "topic_counts")
    stream = table_stream(spark, base_dir, "topic_records", TOPIC_SCHEMA)
    jobs.run_available(jobs.start_topic_counts, stream, f"{work}/out", f"{work}/checkpoint")
    return jobs.final_documents(spark, f"{work}/out")


def topic_window_stats_to_topic(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Count and mean per sensor and 10-second window, from topic ``sensor`` to messages for topic ``sinktest``.

    Late readings change their window too. The messages lie in ``work`` in the layout that a topic writer takes.
    """
    work = work or work_dir(spark, "window_stats")
    stream = table_stream(spark, base_dir, "topic_records", TOPIC_SCHEMA)
    jobs.run_available(jobs.start_topic_window_stats, stream, f"{work}/out", f"{work}/checkpoint")
    return jobs.final_window_stats(spark, f"{work}/out")


def stream_sensor_alerts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Jumps of 10 degrees and rises that last 10 seconds, from one checkpointed stream of readings."""
    work = work or work_dir(spark, "sensor_alerts")
    stream = table_stream(spark, base_dir, "readings", READINGS_SCHEMA)
    jobs.run_available(jobs.start_sensor_alerts, stream, f"{work}/out", f"{work}/checkpoint")
    return jobs.all_sensor_alerts(spark, f"{work}/out", f"{work}/checkpoint")


def silent_sensor_alerts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Sensors not seen again within a minute, and when they came back, from a checkpointed stream."""
    work = work or work_dir(spark, "silence_alerts")
    stream = table_stream(spark, base_dir, "readings", READINGS_SCHEMA)
    jobs.run_available(jobs.start_silence_alerts, stream, f"{work}/out", f"{work}/checkpoint")
    latest = table(spark, base_dir, "readings").agg(F.max("arrived"))
    return jobs.all_silence_alerts(spark, f"{work}/out", f"{work}/checkpoint", latest)


def stream_late_readings(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Readings too late for their 5-second window, parted from the others by a checkpointed stream."""
    work = work or work_dir(spark, "late_readings")
    stream = table_stream(spark, base_dir, "readings", READINGS_SCHEMA)
    jobs.run_available(event_order.start_late_split, stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").where("outcome = 'late'").select("seq", "id", "ts", "temp")


def event_time_spikes(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Readings that stand out by 10 degrees from both neighbours in event-time order, from a checkpointed stream."""
    work = work or work_dir(spark, "spikes")
    stream = table_stream(spark, base_dir, "readings", READINGS_SCHEMA)
    jobs.run_available(event_order.start_spikes, stream, f"{work}/out", f"{work}/checkpoint")
    return event_order.all_spikes(spark, f"{work}/out")


def line_stores(spark: SparkSession, base_dir: str, work: str) -> dict[str, stores.Store]:
    """The temperature hash, the SQL table and the search index as shared folders below ``work``."""
    client = lambda batch_id: folder_store.opener(f"{work}/stores", batch_id)
    table_now = KeyedTable(spark, f"{work}/sensor_temp", ["id"])
    return {
        "hash": stores.hash_store(client),
        "sql": stores.table_store(table_now, table(spark, base_dir, "sensor_temp")),
        "index": stores.index_store(client),
    }


def lines_to_stores(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """What hash, SQL table and search index hold after one checkpointed stream over all raw lines.

    ``(store, id, line_id, ts, temp)``. The hash keeps no line, so its lines are looked up in the index.
    """
    work = work or work_dir(spark, "line_stores")
    lines = table_stream(spark, base_dir, "reading_lines", LINES_SCHEMA)
    jobs.run_available(stores.start_line_stores, lines, line_stores(spark, base_dir, work), f"{work}/out", f"{work}/checkpoint")
    document = F.from_json("value", "line_id bigint, id string, time string, temperature string").alias("d")
    documents = folder_store.entries(spark, f"{work}/stores", "sensor").select(document).select(
        "d.id", "d.line_id", F.col("d.time").cast("bigint").alias("ts"), F.col("d.temperature").cast("double").alias("temp"))
    fields = folder_store.entries(spark, f"{work}/stores", "sensor_temp").select(F.col("key").alias("id"), F.col("value").cast("double").alias("temp"))
    fields = fields.join(stores.latest_lines(documents).drop("temp"), "id", "left")
    result = documents.withColumn("store", F.lit("index")).unionByName(fields.withColumn("store", F.lit("hash")))
    rows = KeyedTable(spark, f"{work}/sensor_temp", ["id"]).rows()
    if rows is not None:
        result = result.unionByName(rows.withColumn("store", F.lit("sql")))
    return result.select("store", "id", "line_id", "ts", "temp")
