"""Operators on small hand-made inputs with expected values, and against row-at-a-time models."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflow.operators import aggregates, alerts, changelog, lateness, routing, state, windows, words
from sensorflow.sources.tables import valid_readings
from tests import models
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

SCHEMA = "seq bigint, id string, ts bigint, temp double"
BASIC = [
    (1, "sensor_1", 100, 35.0), (2, "sensor_6", 101, 15.0), (3, "sensor_10", 102, 38.0),
    (4, "sensor_1", 103, 37.0), (5, "sensor_1", 105, 37.0), (6, "sensor_6", 109, 30.0),
    (7, "sensor_1", 110, 27.0), (8, "sensor_6", 112, 21.0), (9, "sensor_1", 119, 40.0),
]


@pytest.fixture()
def basic(spark):
    return spark.createDataFrame(BASIC, SCHEMA)


def test_tags_and_routes_treat_thirty_as_low(basic):
    tags = dict(rows_of(routing.tag_high_low(basic).select("seq", "tag").collect()))
    assert [tags[i] for i in range(1, 10)] == ["high", "low", "high", "high", "high", "low", "low", "low", "high"]
    routes = dict(rows_of(routing.route(basic).select("seq", "route").collect()))
    assert routes[6] == "side" and routes[1] == "main"


def test_rolling_max_keeps_first_of_a_tie(basic):
    got = {r[0]: (r[2], r[3]) for r in rows_of(aggregates.rolling_max_reading(basic).collect())}
    assert got[5] == (103, 37.0) and got[7] == (103, 37.0) and got[9] == (119, 40.0)


def test_rolling_reduce_emits_current_ts(basic):
    got = {r[0]: (r[2], r[3]) for r in rows_of(aggregates.rolling_reduce_max(basic).collect())}
    assert got[5] == (105, 37.0) and got[7] == (110, 37.0) and got[8] == (112, 30.0)


def test_count_avg_and_latest(basic):
    got = {r[0]: (r[1], r[2]) for r in rows_of(aggregates.count_avg(basic).collect())}
    assert got["sensor_1"] == (5, pytest.approx(35.2)) and got["sensor_6"] == (3, pytest.approx(22.0))
    latest = {r[0]: r[3] for r in rows_of(aggregates.latest_per_key(basic).collect())}
    assert latest == {"sensor_1": 40.0, "sensor_6": 21.0, "sensor_10": 38.0}


def test_jump_alert_at_exactly_threshold(basic):
    got = sorted(rows_of(alerts.jump_alerts(basic).collect()))
    assert got == [(6, "sensor_6", 15.0, 30.0), (7, "sensor_1", 37.0, 27.0), (9, "sensor_1", 27.0, 40.0)]


def test_changelog_row_count(basic):
    got = rows_of(changelog.retract_count_avg(basic).collect())
    per_id = {}
    for r in got:
        per_id[r[2]] = per_id.get(r[2], 0) + 1
    assert per_id == {"sensor_1": 9, "sensor_6": 5, "sensor_10": 1}


def test_count_window_size_ten_slide_two(spark):
    df = spark.createDataFrame([(i, "s", i, float(i)) for i in range(1, 14)], SCHEMA)
    got = sorted(rows_of(windows.count_window_avg(df, size=10, slide=2).collect()))
    assert [(r[0], r[2]) for r in got] == [(2, 1.5), (4, 2.5), (6, 3.5), (8, 4.5), (10, 5.5), (12, 7.5)]


LATE = [
    (1, "sensor_1", 100, 20.0), (2, "sensor_1", 104, 18.0), (3, "sensor_1", 106, 25.0), (4, "sensor_1", 102, 18.0),
    (5, "sensor_6", 107, 9.0), (6, "sensor_1", 103, 15.0), (7, "sensor_6", 166, 30.0), (8, "sensor_1", 101, 16.0),
    (9, "sensor_6", 167, 31.0), (10, "sensor_1", 100, 1.0), (11, "sensor_1", 105, 24.0),
]


def test_lateness_statuses_and_firings(spark):
    df = spark.createDataFrame(LATE, SCHEMA)
    st = dict(rows_of(lateness.late_status(df).select("seq", "status").collect()))
    assert [st[i] for i in range(1, 12)] == ["on_time"] * 5 + ["late_update", "on_time", "late_update", "on_time",
                                                                "too_late", "late_update"]
    fires = rows_of(lateness.window_firings(df).select("trigger_seq", "id", "window_end", "ts", "temp").collect())
    assert sorted(fires, key=repr) == sorted([
        (5, "sensor_1", 105, 104, 18.0), (6, "sensor_1", 105, 103, 15.0), (7, "sensor_1", 110, 106, 25.0),
        (7, "sensor_6", 110, 107, 9.0), (8, "sensor_1", 105, 103, 15.0), (11, "sensor_1", 110, 105, 24.0),
        (None, "sensor_6", 170, 166, 30.0),
    ], key=repr)


RISING = {
    "up": [(0, 1.0), (4, 2.0), (8, 3.0), (12, 4.0), (25, 5.0)],
    "dip": [(0, 5.0), (4, 6.0), (9, 4.0)],
    "flat": [(0, 7.0), (5, 7.0)],
    "cold": [(0, -5.0), (3, -4.0)],
    "again": [(0, 1.0), (10, 0.5), (12, 2.0)],
    "solo": [(0, 3.0)],
}


def test_rising_alert_cases(spark):
    rows, seq = [], 0
    for key, pts in RISING.items():
        for t, v in pts:
            seq += 1
            rows.append((seq, key, v, pd.Timestamp(t, unit="s", tz="UTC").to_pydatetime()))
    df = spark.createDataFrame(rows, "seq bigint, id string, temp double, arrived timestamp")
    got = sorted((r[0], r[1]) for r in rows_of(alerts.rising_alerts(df).select("id", F.unix_seconds("fire_time")).collect()))
    assert got == sorted([("up", 10), ("flat", 10), ("cold", 13), ("again", 10), ("again", 22), ("solo", 10)])


@pytest.mark.parametrize("rows_per_bucket", [1000, 5])
def test_rises_where_ids_and_times_are_missing(spark, rows_per_bucket):
    """Made-up readings. Without an id no fall is matched to a rise; a fall without a time counts from the next time."""
    temps = [5, 6, 6, 3, 4, 9, 9, 2, 1, 8, 8, 7, 7, 9, 3, 5]
    rows = [(2 * i + k, key, float(t), None if i in (3, 4, 9) else 7 * i) for i, t in enumerate(temps) for k, key in enumerate([None, "a"])]
    df = spark.createDataFrame(rows, "seq long, id string, temp double, at long").withColumn("arrived", F.timestamp_seconds("at"))
    found = alerts.rises(df, rows_per_bucket=rows_per_bucket).select("id", F.unix_seconds("fire_time"), F.unix_seconds("fall_time"))
    got = rows_of(found.collect())
    assert sorted(r[1:] for r in got if r[0] and r[2]) == [(10, 35), (45, 49), (101, 98)]
    assert [r[1:] for r in got if r[0] and not r[2]] == [(115, None)]
    assert (None, 10, None) in got and not any(r[2] for r in got if r[0] is None)


@pytest.mark.parametrize("line,expected", [
    ("a  b  ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("  ", []), ("x\ty z", ["x\ty", "z"]),
])
def test_tokens_follow_split_rules(spark, line, expected):
    df = spark.createDataFrame([(1, line)], "line_id bigint, value string")
    got = [r[2] for r in sorted(words.tokens(df).collect(), key=lambda r: r[1])]
    assert got == expected


@pytest.mark.parametrize("rows_per_bucket", [None, 500])
def test_firings_and_rises_match_models_on_odd_rows(spark, rows_per_bucket):
    from sensorflow.sources.tables import readings

    base = data_dir("odd")
    raw = pd.read_parquet(f"{base}/readings.parquet").sort_values("seq")
    valid = [dict(seq=int(s), id=i, ts=int(t), temp=float(v)) for s, i, t, v in zip(raw.seq, raw.id, raw.ts, raw.temp)
             if not pd.isna(t) and not pd.isna(v)]
    df = valid_readings(readings(spark, base, ("seq", "id", "ts", "temp")))
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    got = rows_of(lateness.window_firings(df, **kw).collect())
    assert_same_rows(got, models.window_firings(valid))
    rr = [dict(seq=int(s), id=i, temp=float(v), clock=int(pd.Timestamp(a).value // 1000))
          for s, i, v, a in zip(raw.seq, raw.id, raw.temp, raw.arrived) if not pd.isna(v)]
    r = readings(spark, base, ("seq", "id", "temp", "arrived")).where("temp is not null and not isnan(temp)")
    got = rows_of(alerts.rising_alerts(r, **kw).select("id", F.unix_micros("fire_time")).collect())
    assert_same_rows(got, models.rising_alerts(rr))
    got = rows_of(windows.count_window_avg(df, **kw).collect())
    assert_same_rows(got, models.count_window_avg(valid))


def test_many_buckets_equal_one_bucket(spark):
    from sensorflow.sources.tables import readings

    base = data_dir("odd")
    df = valid_readings(readings(spark, base, ("seq", "id", "ts", "temp")))
    for fn in (aggregates.rolling_max_reading, aggregates.rolling_reduce_max, changelog.retract_count_avg,
               lambda d, **k: state.recent_history(d, n=3, **k), alerts.jump_alerts,
               lambda d, **k: windows.over_rows_count_avg(d, **k), lambda d, **k: state.global_running_count(d, **k)):
        one = rows_of(fn(df).collect())
        many = rows_of(fn(df, rows_per_bucket=300).collect())
        assert_same_rows(many, one)


def test_partitioning_laws(spark):
    from sensorflow.operators import partitioning
    from sensorflow.sources.tables import readings

    df = readings(spark, data_dir("sf0.01"), ("seq", "id", "ts", "temp"))
    n = df.count()
    by_key = partitioning.by_key(df, partitions=8).groupBy("id").agg(F.countDistinct("part").alias("p"))
    assert by_key.where("p > 1").count() == 0
    sizes = [r[1] for r in partitioning.shuffled(df, 8).groupBy("part").count().collect()]
    assert sum(sizes) == n and max(sizes) <= 2 * n / len(sizes)
    assert partitioning.single(df).select("part").distinct().count() == 1
    assert partitioning.single(df.repartition(3)).rdd.getNumPartitions() == 3
    t = partitioning.task_index(df)
    assert t.count() == n and t.where("task < 0").count() == 0


def test_attribute_map_and_resettable_reduce(spark):
    rows = [(1, "a", 1, 10.0), (2, "a", 2, 40.0), (3, "a", 3, None), (4, "a", 4, 12.0), (5, "a", 5, 35.0), (6, "b", 6, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    m = {r[0]: r[1] for r in state.latest_attribute_map(valid_readings(df)).collect()}
    assert m["a"] == {"high": 35.0, "low": 12.0} and m["b"] == {"low": 1.0}
    red = {r[0]: r[2:] for r in state.resettable_running_reduce(df).collect()}
    assert red[2] == (0, 2, 40.0, 50.0) and red[4] == (1, 1, 12.0, 12.0) and red[5] == (1, 2, 35.0, 47.0)
