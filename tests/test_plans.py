"""Physical plans: batch operators stay in the JVM, keyed scans split hot keys, scans are pruned."""

import pytest

from sensorflow.operators import aggregates, alerts, lateness, state, windows
from sensorflow.plans import event_time, readings
from sensorflow.sources.tables import readings as read_readings
from sensorflow.sources.tables import valid_readings
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    readings.rolling_max_reading, readings.retract_changelog_count_avg, readings.temp_rising_alert,
    readings.recent_temp_history, event_time.count_window_avg, event_time.late_window_firings,
    event_time.over_rows_count_avg, readings.latest_temp_sql_upsert,
])
def test_batch_jobs_have_no_python_stage(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(n in text for n in PYTHON_NODES), text


def test_keyed_scans_partition_by_key_and_range(spark):
    df = valid_readings(read_readings(spark, data_dir("sf0.01"), ("seq", "id", "ts", "temp")))
    for out in (aggregates.rolling_max_reading(df, rows_per_bucket=1000), alerts.jump_alerts(df, rows_per_bucket=1000),
                state.keyed_running_count(df, rows_per_bucket=1000)):
        text = plan_text(out)
        assert "Window" in text and "_bkt" in text
        for line in text.splitlines():
            if line.strip().startswith("Window") or "Window [" in line:
                assert "_bkt" in line or "partitionBy" not in line


def test_global_watermark_is_split_into_ranges(spark):
    df = valid_readings(read_readings(spark, data_dir("sf0.01"), ("seq", "id", "ts", "temp")))
    text = plan_text(lateness.with_watermark_before(df, rows_per_bucket=1000))
    windows_over_rows = [l for l in text.splitlines() if "Window [" in l and "_maxts" in l]
    assert windows_over_rows and all("_bkt" in l for l in windows_over_rows)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    text = plan_text(readings.sensor6_filter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,sensor_6)]" in text
    assert "ReadSchema: struct<seq:bigint,id:string,temp:double>" in text
    text = plan_text(windows.tumble_min(valid_readings(read_readings(spark, data_dir("sf0.001"), ("seq", "id", "ts", "temp")))))
    assert "IsNotNull(ts)" in text and "IsNotNull(temp)" in text
