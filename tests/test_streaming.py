"""Streaming jobs: stop and restart give the same result as one run, and match the batch jobs."""

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.words import running_word_count, tokens
from sensorflow.sources.lines import ingest_lines
from sensorflow.sources.tables import table
from sensorflow.streaming import jobs
from sensorflow.streaming.sources import LINES_SCHEMA, READINGS_SCHEMA, WORD_LINES_SCHEMA, landing_folder
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def land(df, folder, order, parts):
    """Land a table as ``parts`` files in order, each written after the previous one."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)).coalesce(1).write.mode(
            "append").parquet(folder)


def test_sensor_counts_survive_restart(spark, scratch):
    src = table(spark, data_dir("sf0.001"), "readings")
    land(src, f"{scratch}/in", "seq", 4)
    stream = landing_folder(spark, f"{scratch}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    q = jobs.start_sensor_counts(stream, f"{scratch}/out", f"{scratch}/ck", trigger={"processingTime": "0 seconds"})
    jobs.poll_progress(q, 1)
    q.stop()
    stream = landing_folder(spark, f"{scratch}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    jobs.run_available(jobs.start_sensor_counts, stream, f"{scratch}/out", f"{scratch}/ck")
    got = rows_of(jobs.final_counts(spark, f"{scratch}/out").collect())
    exp = rows_of(src.groupBy("id").agg(F.count(F.lit(1))).collect())
    assert_same_rows(got, exp)


def test_line_ingest_restart_no_loss_no_duplicates(spark, scratch):
    src = table(spark, data_dir("odd"), "reading_lines")
    land(src, f"{scratch}/in", "line_id", 3)
    stream = landing_folder(spark, f"{scratch}/in", LINES_SCHEMA, max_files_per_trigger=1)
    q = jobs.start_line_ingest(stream, f"{scratch}/out", f"{scratch}/ck", trigger={"processingTime": "0 seconds"})
    jobs.poll_progress(q, 1)
    q.stop()
    stream = landing_folder(spark, f"{scratch}/in", LINES_SCHEMA, max_files_per_trigger=1)
    jobs.run_available(jobs.start_line_ingest, stream, f"{scratch}/out", f"{scratch}/ck")
    good, _ = ingest_lines(src)
    assert_same_rows(rows_of(jobs.ingested_readings(spark, f"{scratch}/out").collect()), rows_of(good.collect()))
    assert spark.read.parquet(f"{scratch}/out").count() == src.count()


def test_running_word_count_stream_matches_batch_over_batches(spark, scratch):
    src = table(spark, data_dir("sf0.001"), "word_lines")
    land(src, f"{scratch}/in", "line_id", 3)
    lines = landing_folder(spark, f"{scratch}/in", WORD_LINES_SCHEMA, max_files_per_trigger=1)
    jobs.run_available(jobs.start_running_word_count, tokens(lines), f"{scratch}/out", f"{scratch}/ck")
    got = rows_of(spark.read.parquet(f"{scratch}/out").select("line_id", "pos", "word", "cnt").collect())
    assert_same_rows(got, rows_of(running_word_count(src).collect()))


def test_jump_alerts_and_upsert_go_on_from_the_same_folder(spark, scratch):
    from sensorflow.plans.lines import lines_jump_alerts, lines_latest_temp
    from sensorflow.plans.streams import lines_jump_alerts_upsert, lines_upserted_table

    base = data_dir("sf0.001")
    src = table(spark, base, "reading_lines")
    half = src.approxQuantile("line_id", [0.5], 0.0)[0]
    table(spark, base, "sensor_temp").write.parquet(f"{scratch}/in/sensor_temp.parquet")
    for part in (src.where(F.col("line_id") <= half), src.where(F.col("line_id") > half)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in/reading_lines.parquet")
        alerts = lines_jump_alerts_upsert(spark, f"{scratch}/in", f"{scratch}/work")
    assert_same_rows(rows_of(alerts.collect()), rows_of(lines_jump_alerts(spark, base).collect()))
    assert_same_rows(rows_of(lines_upserted_table(spark, f"{scratch}/work").collect()), rows_of(lines_latest_temp(spark, base).collect()))


def test_topic_counts_stream_counts_each_record_once(spark):
    from sensorflow.plans import streams, topics

    base = data_dir("odd")
    assert_same_rows(rows_of(streams.topic_counts_index_upsert(spark, base).collect()),
                     rows_of(topics.topic_counts_index_upsert(spark, base).collect()))


def test_rising_alert_stream_matches_batch_over_batches(spark, scratch):
    from sensorflow.plans.readings import temp_rising_alert

    base = data_dir("sf0.001")
    src = table(spark, base, "readings")
    land(src, f"{scratch}/in", "seq", 3)
    stream = landing_folder(spark, f"{scratch}/in", READINGS_SCHEMA, max_files_per_trigger=1)
    jobs.run_available(jobs.start_rising_alerts, stream, f"{scratch}/out", f"{scratch}/ck")
    got = rows_of(spark.read.parquet(f"{scratch}/out").select("id", F.unix_micros("fire_time")).collect())
    # A stream has no end of input: a deadline later than the last arrival fires only when the
    # watermark passes it, so compare the alerts due by the last arrival.
    last = src.agg(F.max(F.unix_micros("arrived"))).first()[0]
    exp = [r for r in rows_of(temp_rising_alert(spark, base).select("id", F.unix_micros("fire_time")).collect()) if r[1] <= last]
    assert_same_rows(got, exp)


def test_waiting_has_no_limit_unless_one_is_given():
    class Endless:
        """Stands in for a query that outlasts every limit."""

        name, stopped = "endless", False

        def awaitTermination(self, timeout=None):
            return None if timeout is None else False

        def stop(self):
            self.stopped = True

        def exception(self):
            return None

    query = Endless()
    jobs.wait_until_done(query)
    assert not query.stopped
    with pytest.raises(TimeoutError):
        jobs.wait_until_done(query, 1)
