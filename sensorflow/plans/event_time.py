"""Jobs over time and row windows, watermarks and late data of ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import fold, lateness, windows
from sensorflow.sources.tables import readings, valid_readings


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_readings(readings(spark, base_dir, ("seq", "id", "ts", "temp")))


def tumble_min_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coldest valid reading per sensor and 5-second event-time window."""
    return windows.tumble_min(_valid(spark, base_dir), size=5)


def tumble_count_avg_10s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean per sensor and 10-second event-time window, late readings dropped."""
    return windows.tumble_count_avg(_valid(spark, base_dir), size=10, delay=2).select("id", "window_end", "cnt", "avg_temp")


def over_rows_count_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean over each reading and the two before it in event-time order."""
    return windows.over_rows_count_avg(_valid(spark, base_dir), preceding=2, delay=2)


def count_window_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every second valid reading of a sensor, the mean of its last ten."""
    return windows.count_window_avg(_valid(spark, base_dir), size=10, slide=2)


def proctime_tumble_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per sensor in 15-second windows of arrival time."""
    return windows.proctime_tumble_count(readings(spark, base_dir, ("id", "arrived")))


def proctime_tumble_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, window_end ms, cnt)`` per sensor and 15-second window of arrival time."""
    return windows.proctime_window_counts(readings(spark, base_dir, ("id", "arrived")))


def late_status_per_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading classified against its 5-second window: on time, late update, too late."""
    s = lateness.late_status(_valid(spark, base_dir), size=5, delay=2, lateness=60)
    return s.select("seq", "id", "ts", "window_end", "status")


def too_late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings whose 5-second window expired beyond one minute of allowed lateness."""
    return lateness.too_late(_valid(spark, base_dir), size=5, delay=2, lateness=60).select("seq", "id", "ts", "temp")


def late_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firing of per-sensor coldest-reading windows with lateness."""
    return lateness.window_firings(_valid(spark, base_dir), size=5, delay=2, lateness=60)


def late_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coldest-reading windows to replace or add once readings that came too late are counted."""
    return lateness.window_corrections(_valid(spark, base_dir), size=5, delay=2, lateness=60)


def longest_rise_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's longest stretch of valid readings without a fall in temperature."""
    return fold.longest_rise(_valid(spark, base_dir))


def event_time_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far valid readings arrive behind event time, to choose a watermark delay that loses few of them."""
    return lateness.lag_report(_valid(spark, base_dir))
