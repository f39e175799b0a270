"""Raw comma-separated reading lines: ingestion with quarantine, and the CSV table view.

Lines arrive as ``id,ts,temp`` from files, sockets and a device feed. The device feed sends
``ts`` in epoch milliseconds; the others in seconds. Ingestion splits on commas, ignores fields
past the third, keeps the id exactly as written and parses the numbers strictly. A line that does
not parse is not dropped silently: it goes to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.parse import strict_decimal, strict_integer, trimmed

MILLISECOND_ORIGINS = ("feed",)

REASON_BLANK = "blank"
REASON_FIELDS = "too_few_fields"
REASON_TS = "bad_ts"
REASON_TEMP = "bad_temp"


def floor_div(col: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any bigint."""
    below = (col < 0) & (F.pmod(col, F.lit(divisor)) != 0)
    return F.call_function("div", col, F.lit(divisor)) - below.cast("bigint")


def parse_lines(
    lines: DataFrame,
    value: str = "value",
    origin: str | None = "origin",
    ms_origins=MILLISECOND_ORIGINS,
    ts_in_ms: bool = False,
) -> DataFrame:
    """Annotate each line with its parsed fields and a rejection reason (null when it parses).

    Adds ``id``, ``ts_raw`` (the second field as an integer, in the line's own unit), ``ts``
    (epoch seconds), ``temp`` and ``reason``. ``ts_in_ms`` forces millisecond handling for every
    line; otherwise lines whose ``origin`` is in ``ms_origins`` are taken as milliseconds.
    The line is split once and each field trimmed once, in successive projections, so long junk
    lines are scanned a bounded number of times.
    """
    cols = lines.columns
    fields = F.split(F.col(value), ",", -1)
    step = lines.select(
        *cols,
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("_f0"),
        trimmed(F.get(fields, 1)).alias("_f1"),
        trimmed(F.get(fields, 2)).alias("_f2"),
        (trimmed(F.col(value)) == "").alias("_blank"),
    )
    step = step.select(
        *cols, "_n", "_f0", "_blank",
        strict_integer("_f1", is_trimmed=True).alias("_ts"),
        strict_decimal("_f2", is_trimmed=True).alias("_temp"),
    )
    if ts_in_ms:
        is_ms = F.lit(True)
    elif origin is not None:
        is_ms = F.col(origin).isin(*ms_origins)
    else:
        is_ms = F.lit(False)
    n = F.col("_n")
    reason = (
        F.when(F.col("_blank"), F.lit(REASON_BLANK))
        .when(n < 3, F.lit(REASON_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(REASON_TS))
        .when(F.col("_temp").isNull(), F.lit(REASON_TEMP))
    )
    return step.select(
        *cols,
        F.when(n >= 1, F.col("_f0")).alias("id"),
        F.when(n >= 2, F.col("_ts")).alias("ts_raw"),
        F.when(n >= 2, F.when(is_ms, floor_div(F.col("_ts"), 1000)).otherwise(F.col("_ts"))).alias("ts"),
        F.when(n >= 3, F.col("_temp")).alias("temp"),
        reason.alias("reason"),
    )


def ingest_lines(lines: DataFrame, key: str = "line_id", **kwargs) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(readings, quarantine)``.

    ``readings`` has ``key, id, ts, temp`` for every line that parses; ``quarantine`` has the
    line's own columns plus ``reason`` for every other line. Together they hold every input line
    exactly once. Lines landed twice stay two rows: deduplication is a separate decision.
    """
    parsed = parse_lines(lines, **kwargs)
    good = parsed.where(F.col("reason").isNull()).select(key, "id", "ts", "temp")
    bad = parsed.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    return good, bad


def write_ingested(lines: DataFrame, out_dir: str, key: str = "line_id", **kwargs) -> DataFrame:
    """Write readings and quarantine in one pass over the lines, and return what ``out_dir`` has then.

    Both outputs come from the same scan: every line is tagged with its outcome and the write is
    partitioned by that tag, giving ``outcome=reading`` and ``outcome=quarantine`` folders.
    """
    parsed = parse_lines(lines, **kwargs)
    tagged = parsed.select(
        key,
        *[c for c in lines.columns if c != key],
        "id",
        "ts",
        "temp",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("reading")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    tagged.write.mode("append").partitionBy("outcome").parquet(out_dir)
    return lines.sparkSession.read.schema(tagged.schema).parquet(out_dir)


def csv_table(lines: DataFrame, value: str = "value", key: str = "line_id") -> DataFrame:
    """Lines typed as a headerless CSV table ``(id, timestamp, temp)``.

    Blank lines are skipped. Fields past the third are ignored and missing ones are null;
    ``timestamp`` is the trimmed second field when it is an integer (no unit conversion) and
    ``temp`` the trimmed third field when it is a finite decimal, otherwise null.
    """
    fields = F.split(F.col(value), ",", -1)
    n = F.size(fields)
    return lines.where(trimmed(F.col(value)) != "").select(
        key,
        F.when(n >= 1, F.get(fields, 0)).alias("id"),
        F.when(n >= 2, strict_integer(F.get(fields, 1))).alias("timestamp"),
        F.when(n >= 3, strict_decimal(F.get(fields, 2))).alias("temp"),
    )
