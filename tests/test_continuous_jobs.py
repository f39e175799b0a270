"""Continuous jobs over many micro-batches, with stops in between, against one pass over all rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.operators import alerts
from sensorflow.plans import event_time, streams
from sensorflow.sources.tables import table
from sensorflow.sources.topics import csv_readings
from sensorflow.streaming import jobs
from sensorflow.streaming.keyed_table import KeyedTable
from sensorflow.streaming.sources import LINES_SCHEMA, READINGS_SCHEMA, TOPIC_SCHEMA, landing_folder, table_stream
from sensorflow.streaming.stores import start_line_stores
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def land(rows, order, folder, files):
    """Write the rows as files in the given order; more can follow."""
    rows = rows.orderBy(order).toArrow()
    step = -(-len(rows) // files)
    os.makedirs(folder, exist_ok=True)
    start = len(os.listdir(folder))
    for i in range(files):
        path = f"{folder}/part-{start + i:04d}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + start + i,) * 2)


@pytest.mark.parametrize("shuffled", [False, True])
def test_window_stats_hold_whatever_the_batches(spark, scratch, shuffled):
    records = table(spark, data_dir("sf0.001"), "topic_records")
    order = F.xxhash64("partition", "offset", "timestamp") if shuffled else F.col("timestamp")
    good, bad = csv_readings(records)
    end = F.col("timestamp") - F.pmod("timestamp", F.lit(10)) + 10
    want = good.groupBy("id", end.alias("window_end")).agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))

    def run():
        jobs.run_available(jobs.start_topic_window_stats, landing_folder(spark, f"{scratch}/in", TOPIC_SCHEMA, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck")

    land(records, order, f"{scratch}/in", 6)
    run()
    # The first records are delivered once more, along with nothing new.
    land(records.orderBy(order).limit(200), order, f"{scratch}/in", 4)
    run()
    assert_same_rows(rows_of(jobs.final_window_stats(spark, f"{scratch}/out").collect()), rows_of(want.collect()))
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == bad.count()


def test_alerts_survive_stops(spark, scratch):
    readings = table(spark, data_dir("sf0.001"), "readings")
    first = readings.where(F.col("seq") <= readings.approxQuantile("seq", [0.5], 0)[0])

    def run():
        stream = landing_folder(spark, f"{scratch}/in", READINGS_SCHEMA, max_files_per_trigger=1)
        jobs.run_available(jobs.start_sensor_alerts, stream, f"{scratch}/out", f"{scratch}/ck")

    land(first, F.col("seq"), f"{scratch}/in", 2)
    run()
    land(readings.join(first, "seq", "left_anti"), F.col("seq"), f"{scratch}/in", 2)
    run()
    valid = readings.where(F.col("temp").isNotNull() & ~F.isnan("temp"))
    jumps = alerts.jump_alerts(valid).join(valid.select("seq", "arrived"), "seq").select(F.lit("jump").alias("kind"), "id", F.col("arrived").alias("alert_time"), "seq", "prev_temp", "temp")
    rises = alerts.rising_alerts(valid).select(F.lit("rise").alias("kind"), "id", F.col("fire_time").alias("alert_time"), *[F.lit(None).cast(t).alias(c) for c, t in (("seq", "long"), ("prev_temp", "double"), ("temp", "double"))])
    assert_same_rows(rows_of(jobs.all_sensor_alerts(spark, f"{scratch}/out", f"{scratch}/ck").collect()), rows_of(jumps.union(rises).collect()))


def test_alerts_of_a_busy_sensor_are_found_in_ranges(spark, scratch):
    """Made-up readings of a busy sensor and a rare one, in three batches of several ranges each."""
    temp = "cast(CASE WHEN id % 50 < 25 THEN id % 50 ELSE id * 7 % 23 END AS double) AS temp"
    readings = spark.range(600).selectExpr("id AS seq", "if(id % 97 = 5, 'rare', 'busy') AS id", "id AS ts", temp, "timestamp_seconds(id) AS arrived")
    land(readings, F.col("seq"), f"{scratch}/in", 3)
    stream = landing_folder(spark, f"{scratch}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    jobs.run_available(jobs.start_sensor_alerts, stream, f"{scratch}/out", f"{scratch}/ck", rows_per_bucket=60)
    got = jobs.all_sensor_alerts(spark, f"{scratch}/out", f"{scratch}/ck").collect()
    assert sorted((r.seq, r.prev_temp) for r in got if r.kind == "jump") == sorted((r.seq, r.prev_temp) for r in alerts.jump_alerts(readings).collect())
    rises = sorted((r.id, r.alert_time) for r in got if r.kind == "rise")
    assert rises == sorted((r.id, r.fire_time) for r in alerts.rising_alerts(readings).collect()) and len(rises) > 10


def test_alerts_read_a_batch_twice(spark, scratch):
    """Once to count its rows, once to find all alerts."""
    query = jobs.start_sensor_alerts(table_stream(spark, data_dir("sf0.001"), "readings", READINGS_SCHEMA), f"{scratch}/out", f"{scratch}/ck")
    jobs.wait_until_done(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2 * table(spark, data_dir("sf0.001"), "readings").count()


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch):
    keyed = KeyedTable(spark, f"{scratch}/table", ["id"], buckets=16)
    frame = lambda rows: spark.createDataFrame(rows, "id string, n long")
    added = lambda rows: rows.groupBy("id").agg(F.sum("n").alias("n"))
    keyed.merge(frame([(str(i), i) for i in range(200)] + [(None, 5)]), 0, added)
    for _ in range(2):  # the second time is a replay
        new = keyed.merge(frame([("7", 100), ("x", 1), (None, 1)]), 1, added)
        assert {(r.id, r.n) for r in new.collect()} == {("7", 107), ("x", 1), (None, 6)}
    assert {(r.id, r.n) for r in keyed.rows().collect()} == {(str(i), i + 100 * (i == 7)) for i in range(200)} | {("x", 1), (None, 6)}
    assert spark.read.parquet(f"{scratch}/table/batch_id=1").select("bucket").distinct().count() <= 3
    assert keyed.merge(frame([]), 2, added).count() == 0


@pytest.mark.parametrize("job, name, order", [
    (streams.silent_sensor_alerts, "readings", "seq"), (streams.event_time_spikes, "readings", "seq"),
    (streams.stream_late_readings, "readings", "seq"), (streams.lines_to_stores, "reading_lines", "line_id"),
])
def test_stops_change_no_result(spark, scratch, job, name, order):
    """The table lands in parts, and the job stops after each."""
    rows = table(spark, data_dir("sf0.001"), name)
    os.makedirs(f"{scratch}/in")
    os.symlink(f"{data_dir('sf0.001')}/sensor_temp.parquet", f"{scratch}/in/sensor_temp.parquet")
    cuts = [float("-inf"), *rows.approxQuantile(order, [0.1, 0.4, 0.41, 0.8], 0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        land(rows.where((F.col(order) > low) & (F.col(order) <= high)), F.col(order), f"{scratch}/in/{name}.parquet", 1)
        got = job(spark, f"{scratch}/in", f"{scratch}/work")
    assert_same_rows(rows_of(got.collect()), rows_of(job(spark, data_dir("sf0.001")).collect()))


def test_every_reading_is_accepted_or_late(spark, scratch):
    streams.stream_late_readings(spark, data_dir("sf0.001"), scratch)
    status = event_time.late_status_per_reading(spark, data_dir("sf0.001"))
    got = spark.read.parquet(f"{scratch}/out").select("seq", "id", "ts", "window_end", "status")
    assert_same_rows(rows_of(got.collect()), rows_of(status.collect()))


def test_a_batch_that_failed_between_two_stores_goes_on_with_the_second(spark, scratch):
    written = []
    keep = streams.line_stores(spark, data_dir("sf0.001"), scratch)
    down = {"sql": True}

    def counted(name):
        def write(readings, batch_id):
            if down.pop(name, False):
                raise ConnectionError(name)
            written.append(name)
            keep[name](readings, batch_id)
        return write

    lines = table_stream(spark, data_dir("sf0.001"), "reading_lines", LINES_SCHEMA)
    watched = {name: counted(name) for name in keep}
    with pytest.raises(Exception, match="ConnectionError"):
        jobs.run_available(start_line_stores, lines, watched, f"{scratch}/out", f"{scratch}/checkpoint")
    jobs.run_available(start_line_stores, lines, watched, f"{scratch}/out", f"{scratch}/checkpoint")
    assert written == ["hash", "sql", "index"]
    got = streams.lines_to_stores(spark, data_dir("sf0.001"), scratch)
    assert_same_rows(rows_of(got.collect()), rows_of(streams.lines_to_stores(spark, data_dir("sf0.001")).collect()))
