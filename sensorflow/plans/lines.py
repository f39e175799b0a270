"""Jobs over the raw ``reading_lines`` table: ingestion, CSV view and line transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, alerts, lateness, routing
from sensorflow.session import work_dir
from sensorflow.sources.lines import csv_table, ingest_lines, parse_lines, write_ingested
from sensorflow.sources.tables import table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "reading_lines").select("line_id", "origin", "value")


def ingest_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the readings and the quarantine of all lines, and return the readings
    ``(line_id, id, ts, temp)``; ``ingest_quarantine`` gives the other lines."""
    written = write_ingested(_lines(spark, base_dir), work_dir(spark, "ingested_lines"))
    return written.where("outcome = 'reading'").select("line_id", "id", "ts", "temp")


def ingest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines ingestion rejects, with the reason."""
    _, bad = ingest_lines(_lines(spark, base_dir))
    return bad


def feed_readings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the device feed: millisecond timestamps kept and converted to seconds."""
    feed = _lines(spark, base_dir).where(F.col("origin") == "feed")
    parsed = parse_lines(feed, ts_in_ms=True).where(F.col("reason").isNull())
    return parsed.select("line_id", "id", F.col("ts_raw").alias("ts_ms"), "ts", "temp")


def readings_csv_view(spark: SparkSession, base_dir: str, view: str = "reading_csv") -> DataFrame:
    """Lines as a headerless CSV table ``(id, timestamp, temp)``, registered as a temporary view."""
    typed = csv_table(_lines(spark, base_dir))
    typed.createOrReplaceTempView(view)
    return spark.table(view)


def csv_sensor_stats(spark: SparkSession, base_dir: str, view: str = "reading_csv") -> DataFrame:
    """Count of typed rows and mean of known temperatures per id, through SQL over the CSV view."""
    readings_csv_view(spark, base_dir, view)
    return spark.sql(f"SELECT id, count(*) AS cnt, avg(temp) AS avg_temp FROM {view} GROUP BY id")


def csv_sensor6(spark: SparkSession, base_dir: str) -> DataFrame:
    """The append-only ``(id, temp)`` rows of sensor_6 from the CSV table."""
    return routing.equals(csv_table(_lines(spark, base_dir)), "sensor_6").select("line_id", "id", "temp")


def line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The length of each raw line in code points."""
    return routing.line_lengths(_lines(spark, base_dir))


def line_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comma-separated field of every raw line, with its position."""
    return routing.line_fields(_lines(spark, base_dir))


def lines_with_prefix(spark: SparkSession, base_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Raw lines starting with ``prefix`` exactly; ``sensor_1`` also keeps ``sensor_10`` and up."""
    return routing.with_prefix(_lines(spark, base_dir).select("line_id", "value"), prefix)


def event_time_min_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole event-time job over ingested lines: window firings and late readings.

    Lines are parsed (bad ones quarantined), ordered by ``line_id``, and run through 5-second
    coldest-reading windows with a 2-second watermark and one minute of allowed lateness.
    """
    good, _ = ingest_lines(_lines(spark, base_dir))
    return lateness.late_job_output(good, size=5, delay=2, lateness=60, order="line_id")


def lines_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-degree jump alerts over ingested lines, ordered by ``line_id``."""
    good, _ = ingest_lines(_lines(spark, base_dir))
    return alerts.jump_alerts(good, order="line_id").select("line_id", "id", "prev_temp", "temp")


def lines_latest_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """``sensor_temp`` after upserting the temperature of each id's highest ``line_id``."""
    from sensorflow.sinks.payloads import upserted_table

    good, _ = ingest_lines(_lines(spark, base_dir))
    latest = aggregates.latest_per_key(good, order="line_id", cols=("temp",))
    return upserted_table(table(spark, base_dir, "sensor_temp").select("id", "temp"), latest)
