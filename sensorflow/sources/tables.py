"""Reading the stored tables.

Every table is one Parquet dataset below a base folder, named after the table. Readers select
only the columns a job needs so the Parquet scan prunes the rest, and filters on stored columns
are written so that they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import configure

READING_COLUMNS = ("seq", "id", "ts", "temp", "arrived")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``base_dir``."""
    return configure(spark).read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, base_dir: str, columns=READING_COLUMNS) -> DataFrame:
    """Typed readings ``(seq, id, ts, temp, arrived)`` in arrival order ``seq``."""
    return table(spark, base_dir, "readings").select(*columns)


def is_valid(ts: str = "ts", temp: str = "temp"):
    """A reading counts when it has an event time and a real temperature (not null, not NaN)."""
    return F.col(ts).isNotNull() & F.col(temp).isNotNull() & ~F.isnan(F.col(temp))


def valid_readings(df: DataFrame, ts: str = "ts", temp: str = "temp") -> DataFrame:
    """Readings that take part in temperature logic; re-sent copies are kept as readings."""
    return df.where(is_valid(ts, temp))
