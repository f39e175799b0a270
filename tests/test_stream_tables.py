"""Streams over stored tables: folders of files, many micro-batches, late redeliveries, extreme times."""

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.lateness import window_end
from sensorflow.plans import lines, streams, topics, words
from sensorflow.sources.lines import floor_div
from sensorflow.sources.tables import table
from sensorflow.streaming import jobs
from sensorflow.streaming.sources import TOPIC_SCHEMA, landing_folder
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, name", [
    (streams.restartable_sensor_counts, "readings"),
    (streams.stream_ingest_reading_lines, "reading_lines"),
    (streams.topic_text_stream, "topic_records"),
    (streams.topic_counts_index_upsert, "topic_records"),
    (streams.word_count_running_stream, "word_lines"),
])
def test_a_table_may_be_a_folder(spark, scratch, job, name):
    base = data_dir("sf0.001")
    table(spark, base, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert rows(job(spark, scratch)) == rows(job(spark, base)) != []


def test_topic_records_count_once_over_many_batches(spark, scratch):
    stored = table(spark, data_dir("odd"), "topic_records")
    n = stored.count()
    for i in range(12):
        # Stored order, so copies and old records come back in later files.
        part = stored.withColumn("_i", F.monotonically_increasing_id()).where(f"_i >= {i * n // 12} and _i < {(i + 1) * n // 12}")
        part.drop("_i").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = landing_folder(spark, f"{scratch}/in", TOPIC_SCHEMA, max_files_per_trigger=1)
    jobs.run_available(jobs.start_topic_counts, stream, f"{scratch}/counts", f"{scratch}/ck")
    want = topics.topic_csv_readings(spark, data_dir("odd")).groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    assert rows(jobs.final_documents(spark, f"{scratch}/counts")) == rows(want)


def test_running_words_equal_the_batch_form(spark):
    base = data_dir("sf0.001")
    batch = words.word_count_running(spark, base)
    assert rows(streams.word_count_running_stream(spark, base).select(*batch.columns)) == rows(batch)


def test_times_at_the_ends_of_bigint(spark):
    values = [-(1 << 63), -1001, -1000, -1, 0, 999, 9007199254741993999, (1 << 63) - 1]
    df = spark.createDataFrame([(v,) for v in values], "t bigint").select("t", floor_div(F.col("t"), 1000).alias("s"), window_end("t", 5).alias("e"))
    for r in df.collect():
        assert r.s == r.t // 1000
        assert r.e == min(max(r.t - r.t % 5, -(1 << 63)) + 5, (1 << 63) - 1)


def test_one_extreme_line_does_not_stop_the_event_time_job(spark, scratch):
    # Made-up lines; the second has the largest time there is.
    spark.createDataFrame([(1, "socket", "a,100,1.5"), (2, "socket", f"a,{(1 << 63) - 1},2.5")], "line_id long, origin string, value string").write.parquet(f"{scratch}/reading_lines.parquet")
    assert lines.event_time_min_lateness(spark, scratch).count() >= 1
