"""Ranges of ordered scans: even shares, and times at the ends of 64 bits. All rows are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.text import split_dropping_trailing
from sensorflow.operators import aggregates, alerts, changelog, lateness, state, windows
from sensorflow.operators.scan import add_bucket, plan_buckets
from tests.compare import assert_same_rows, rows_of

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def test_ranges_are_even_beside_far_off_values(spark):
    values = [*range(0, 6000, 2), HIGHEST, LOWEST, -5]
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    plan = plan_buckets(df, "seq", rows_per_bucket=100)
    rows = add_bucket(df, "seq", plan, "b").orderBy("seq").collect()
    assert max(Counter(r.b for r in rows).values()) <= 200 and len({r.b for r in rows}) > 20
    assert [r.b for r in rows] == [sum(c <= r.seq for c in plan.cuts) for r in rows]


def test_extreme_times_give_the_same_result_in_many_ranges(spark):
    rng = random.Random(5)
    times = [rng.randrange(1000) for _ in range(60)] + [HIGHEST, LOWEST, HIGHEST - 1, LOWEST + 3]
    rng.shuffle(times)
    rows = [(i, rng.choice("ab"), t, float(rng.randrange(40))) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, temp double")
    for job in (lateness.late_job_output, windows.over_rows_count_avg):
        whole, cut = (sorted(map(str, rows_of(job(df, rows_per_bucket=n).collect()))) for n in (1000, 4))
        assert whole == cut and whole


def test_fields_before_a_line_break_are_kept(spark):
    texts = ["s,1,2,,\r", "s,1,,\n", "s,1,,", ",,\r\n", ",,"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r[0] for r in df.select(split_dropping_trailing(F.col("value"), ",")).collect()]
    assert got == [["s", "1", "2", "", "\r"], ["s", "1", "", "\n"], ["s", "1"], ["", "", "\r\n"], []]


@pytest.mark.parametrize("job", [
    changelog.retract_count_avg, aggregates.rolling_max_reading, alerts.rising_alerts, aggregates.rolling_reduce_max, state.keyed_running_count,
])
def test_tasks_follow_the_number_of_ranges(spark, job):
    df = spark.range(600).selectExpr("id AS seq", "concat('s', id % 3) AS id", "id AS ts", "cast(id * 7 % 11 AS double) AS temp", "timestamp_seconds(id) AS arrived")
    cut = job(df, rows_per_bucket=50)
    assert cut.rdd.getNumPartitions() >= 12
    assert_same_rows(rows_of(cut.collect()), rows_of(job(df).collect()))


def test_ranges_read_their_rows_once(spark, scratch):
    """Made-up rows; some have no id, and get no rows of earlier ranges."""
    made = spark.range(600).selectExpr("id AS seq", "if(id % 7 = 0, null, concat('s', id % 3)) AS id", "id AS ts", "cast(id * 7 % 11 AS double) AS temp")
    made.write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    plan = plan_buckets(df, "ts", 50)
    found = windows.with_two_before(df, rows_per_bucket=50)
    got = {r.seq: r for r in found.collect()}
    done = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert done.count("FileScan") == 1 and "Join" not in done
    whole = {r.seq: r for r in windows.with_two_before(df).collect()}
    assert all(got[s] == whole[s] for s in got if got[s].id) and len(got) == 600
    first = {min(s for s in got if got[s].id is None and s >= cut) for cut in plan.cuts}
    assert all(got[s].middle is None for s in first) and got[max(first) + 7].middle.seq == max(first)
