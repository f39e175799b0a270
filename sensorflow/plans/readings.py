"""Jobs over the typed ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, alerts, changelog, partitioning, routing, state
from sensorflow.session import work_dir
from sensorflow.sinks import folder_store, payloads, writers
from sensorflow.sources.tables import readings, table, valid_readings


def _valid(spark: SparkSession, base_dir: str, columns=("seq", "id", "ts", "temp")) -> DataFrame:
    return valid_readings(readings(spark, base_dir, columns))


def sensor_count_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of valid readings and mean temperature per sensor."""
    return aggregates.count_avg(_valid(spark, base_dir)).select("id", "cnt", "avg_temp")


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's last-arrived valid reading: the end state of a last-write-wins store."""
    return aggregates.latest_per_key(_valid(spark, base_dir)).select("id", "seq", "ts", "temp")


def hottest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's hottest valid reading, whole, with its own timestamp; earliest on a tie."""
    return aggregates.hottest_per_key(_valid(spark, base_dir)).select("id", "seq", "ts", "temp")


def rolling_max_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every valid reading, the sensor's hottest reading so far with its own timestamp."""
    return aggregates.rolling_max_reading(_valid(spark, base_dir))


def rolling_reduce_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every valid reading, its own timestamp and the sensor's highest temperature so far."""
    return aggregates.rolling_reduce_max(_valid(spark, base_dir))


def retract_changelog_count_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor count and mean as a retract changelog in arrival order."""
    return changelog.retract_count_avg(_valid(spark, base_dir))


def keyed_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading (valid or not), how many readings its sensor has sent so far."""
    return state.keyed_running_count(readings(spark, base_dir, ("seq", "id")))


def global_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading numbered by its position in overall arrival order."""
    return state.global_running_count(readings(spark, base_dir, ("seq", "id")))


def recent_temp_history(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """For every valid reading, the sensor's previous ``n`` temperatures, oldest first."""
    return state.recent_history(_valid(spark, base_dir), n=n)


def latest_attribute_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the map of temperature band to the latest temperature in that band."""
    return state.latest_attribute_map(_valid(spark, base_dir))


def resettable_running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count, maximum and sum per sensor, cleared by every unreadable reading."""
    return state.resettable_running_reduce(readings(spark, base_dir, ("seq", "id", "ts", "temp")))


def temp_jump_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive valid readings of a sensor that differ by at least 10 degrees."""
    return alerts.jump_alerts(_valid(spark, base_dir))


def temp_rising_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a rise is followed by 10 seconds of arrival time without a fall."""
    df = readings(spark, base_dir, ("seq", "id", "temp", "arrived"))
    df = df.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    return alerts.rising_alerts(df)


def id_length_timers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor-id lengths per reading and the one-second processing-time timers they register."""
    return alerts.id_length_timers(readings(spark, base_dir, ("seq", "id", "arrived")))


def high_low_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings tagged high (above 30) or low; select substreams with ``select_tags``."""
    return routing.tag_high_low(_valid(spark, base_dir))


def high_low_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The high and low substreams unioned back, duplicates kept."""
    tagged = routing.tag_high_low(_valid(spark, base_dir))
    return routing.select_tags(tagged, routing.HIGH, routing.LOW).drop("tag")


def high_low_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """High and low substreams merged into one warning stream of two shapes."""
    tagged = routing.tag_high_low(_valid(spark, base_dir))
    return routing.warnings(tagged)


def high_temp_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings written to the main output (above 30) or the side output in one pass, and read back."""
    routed = routing.route(_valid(spark, base_dir))
    out = work_dir(spark, "high_temp")
    routing.write_routes(routed, out)
    return spark.read.schema(routed.schema).parquet(out).select(*routed.columns)


def sensor6_readings(spark: SparkSession, base_dir: str, view: str = "readings") -> DataFrame:
    """``(seq, id, temp)`` of sensor_6, selected through SQL over the readings registered as a view.

    ``sensor6_filter`` gives the same rows through the DataFrame API.
    """
    readings(spark, base_dir, ("seq", "id", "ts", "temp")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, id, temp FROM {view} WHERE id = 'sensor_6'")


def sensor6_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(seq, id, temp)`` of sensor_6 through the DataFrame API; the filter reaches the scan."""
    return routing.equals(readings(spark, base_dir, ("seq", "id", "temp")), "sensor_6").select("seq", "id", "temp")


def sensor6_csv_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the rows ``(seq, id, temp)`` of sensor_6 to a CSV folder and read it back."""
    rows = sensor6_filter(spark, base_dir)
    out = work_dir(spark, "sensor6_csv")
    writers.append_csv(rows, out)
    return writers.read_csv(spark, out, rows.schema)


def sensor_stats_csv_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write count and mean per sensor, matched by position, as the CSV table ``(id, count, temperature)``
    and read it back."""
    stats = aggregates.count_avg(_valid(spark, base_dir)).select("id", "cnt", "avg_temp")
    out = work_dir(spark, "sensor_stats_csv")
    columns = ["id", "count", "temperature"]
    writers.write_csv_snapshot(stats, out, columns)
    return writers.read_csv(spark, out, stats.toDF(*columns).schema, header=True)


def partition_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings hash-partitioned by sensor, with the partition of each row."""
    return partitioning.by_key(readings(spark, base_dir, ("seq", "id", "ts", "temp")))


def partition_shuffle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings spread round-robin over partitions, with the partition of each row."""
    return partitioning.shuffled(readings(spark, base_dir, ("seq", "id", "ts", "temp")))


def partition_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, all with the same logical partition."""
    return partitioning.single(readings(spark, base_dir, ("seq", "id", "ts", "temp")))


def reading_task_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the index of the task that processed it, with per-task setup."""
    return partitioning.task_index(readings(spark, base_dir, ("seq", "id")))


def readings_to_topic_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(seq, value)``: every reading as the ``SensorReading{…}`` text published unkeyed."""
    return payloads.reading_text(readings(spark, base_dir, ("seq", "id", "ts", "temp")))


def readings_search_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per valid reading in search index ``sensor``, fields as text, as the index holds them."""
    folder = work_dir(spark, "search_index")
    writers.write_documents(payloads.search_documents(_valid(spark, base_dir)), folder_store.opener(folder))
    document = F.from_json("value", "seq bigint, id string, temperature string, time string").alias("d")
    return folder_store.entries(spark, folder, "sensor").select(document).select("d.*")


def latest_temp_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, temp_text)``: hash ``sensor_temp`` with the temperature of each sensor's last-arrived valid reading."""
    folder = work_dir(spark, "temperature_hash")
    writers.write_hash(payloads.hash_fields(aggregates.latest_per_key(_valid(spark, base_dir))), folder_store.opener(folder))
    return folder_store.entries(spark, folder, "sensor_temp").select(F.col("key").alias("id"), F.col("value").alias("temp_text"))


def latest_temp_sql_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table ``sensor_temp`` after upserting each sensor's latest valid temperature by id."""
    latest = aggregates.latest_per_key(_valid(spark, base_dir))
    return payloads.upserted_table(table(spark, base_dir, "sensor_temp").select("id", "temp"), latest)


def reading_console_print(spark: SparkSession, base_dir: str, label: str = "data") -> DataFrame:
    """Readings as the console sink prints them: each row prefixed with the label."""
    df = readings(spark, base_dir, ("seq", "id", "ts", "temp"))
    return df.select(F.lit(label).alias("label"), "seq", "id", "ts", "temp")
