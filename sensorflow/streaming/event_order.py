"""Continuous jobs that judge each reading by the watermark of its own moment, not by that of its micro-batch.

Spark moves a stream's watermark between micro-batches and drops late rows unseen. Here each micro-batch is
preceded by the reading with the largest event time so far, which is kept beside the output. The watermark before
every reading then comes out as in one pass over all readings, whatever the batches are, and late readings stay at
hand. The source must deliver readings in order of arrival (``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators.lateness import DELAY_SECONDS, LATENESS_SECONDS, TOO_LATE, WINDOW_SECONDS, late_status, with_watermark_before
from sensorflow.operators.windows import spikes, with_two_before
from sensorflow.sources.tables import valid_readings
from sensorflow.streaming.jobs import _latest_snapshot, _start, latest_snapshot

COLUMNS = ["seq", "id", "ts", "temp"]


def _behind_front(batch: DataFrame, batch_id: int, front_dir: str) -> tuple[DataFrame, int | None]:
    """The valid readings of a micro-batch after the ``earlier`` one that leads in event time, and the new lead."""
    spark = batch.sparkSession
    rows = valid_readings(batch).select(*COLUMNS, F.lit(False).alias("earlier"))
    front = _latest_snapshot(spark, front_dir, before=batch_id)
    if front is not None:
        rows = rows.unionByName(front.withColumn("earlier", F.lit(True)))
    rows = rows.persist()
    own = f"{front_dir}/batch_id={batch_id}"
    rows.select(*COLUMNS).orderBy(F.desc("ts")).limit(1).write.mode("overwrite").parquet(own)
    lead = spark.read.parquet(own).first()
    return rows, lead and lead.ts


def start_late_split(readings: DataFrame, out_dir: str, checkpoint: str, size: int = WINDOW_SECONDS, delay: int = DELAY_SECONDS,
                     lateness: int = LATENESS_SECONDS, trigger=None, name=None) -> StreamingQuery:
    """Part a stream of readings into those in time for their window and those too late for it.

    Every valid reading ends up in ``outcome=accepted`` or ``outcome=late``, once. A replayed batch rewrites
    its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, _ = _behind_front(batch, batch_id, f"{out_dir}-front")
        outcome = F.when(F.col("status") == TOO_LATE, "late").otherwise("accepted").alias("outcome")
        parted = late_status(rows, size, delay, lateness).where(~F.col("earlier")).select(*COLUMNS, "window_end", "status", outcome)
        parted.write.partitionBy("outcome").mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        rows.unpersist()

    return _start(readings, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def start_spikes(readings: DataFrame, out_dir: str, checkpoint: str, threshold: float = 10.0, delay: int = DELAY_SECONDS,
                 trigger=None, name=None) -> StreamingQuery:
    """List readings that stand out by ``threshold`` from both neighbours in event-time order of their sensor.

    Late readings and re-sent copies take no part. A reading waits (``waiting``) until the watermark has passed it,
    since an earlier one may still come; the last two of each sensor stay, as neighbours of the next. A spike is given
    out (``spikes``) once the reading after it has its final place. A replayed batch rewrites both.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, lead = _behind_front(batch, batch_id, f"{out_dir}/front")
        # A copy of a reading that was late, or has its final place already, is late too.
        kept = with_watermark_before(rows, delay).where(~F.col("earlier") & (F.col("wm").isNull() | (F.col("ts") > F.col("wm"))))
        kept = kept.select(*COLUMNS)
        waiting = _latest_snapshot(batch.sparkSession, f"{out_dir}/waiting", before=batch_id)
        kept = kept if waiting is None else kept.unionByName(waiting)
        once = kept.groupBy("id", "ts", "temp").agg(F.min("seq").alias("seq")).select(*COLUMNS).persist()
        placed = with_two_before(once).persist()
        final = F.col("ts") <= F.lit(None if lead is None else max(lead - delay, -(1 << 63))).cast("bigint")
        spikes(placed.where(final), threshold).write.mode("overwrite").parquet(f"{out_dir}/spikes/batch_id={batch_id}")
        last = placed.where(final).groupBy("id").agg(F.max(F.struct("ts", "seq", "temp", "middle")).alias("r"))
        last = last.select("id", F.explode(F.array(F.struct("r.seq", "r.ts", "r.temp"), "r.middle")).alias("r")).where("r is not null")
        still = placed.where(~final).select(*COLUMNS).unionByName(last.select("r.seq", "id", "r.ts", "r.temp"))
        still.write.mode("overwrite").parquet(f"{out_dir}/waiting/batch_id={batch_id}")
        for df in (placed, once, rows):
            df.unpersist()

    return _start(readings, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def all_spikes(spark: SparkSession, out_dir: str, threshold: float = 10.0) -> DataFrame:
    """All spikes of a finished input: those given out, and those among the readings that still wait."""
    given = spark.read.parquet(f"{out_dir}/spikes").drop("batch_id")
    return given.unionByName(spikes(with_two_before(latest_snapshot(spark, f"{out_dir}/waiting")), threshold))
