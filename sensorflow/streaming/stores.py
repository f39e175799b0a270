"""One stream of raw reading lines that keeps several stores current."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.sinks import payloads
from sensorflow.sinks.writers import write_documents, write_hash
from sensorflow.sources.lines import ingest_lines
from sensorflow.streaming.jobs import _start
from sensorflow.streaming.keyed_table import KeyedTable

#: Writes the readings ``(line_id, id, ts, temp)`` of one micro-batch, given its number.
Store = Callable[[DataFrame, int], None]


def _once(spark: SparkSession, record: str, write: Callable[[], None]) -> None:
    """Call ``write`` unless the file ``record`` says that it was done, then leave that record."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(record)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        write()
        files.create(path, True).close()


def latest_lines(readings: DataFrame) -> DataFrame:
    """The reading of the highest line per sensor."""
    last = readings.groupBy("id").agg(F.max(F.struct("line_id", "ts", "temp")).alias("r"))
    return last.select("id", "r.*")


def hash_store(open_client: Callable[[int], Callable[[], object]]) -> Store:
    """Hash ``sensor_temp``: each sensor's latest temperature as text."""
    return lambda readings, batch_id: write_hash(payloads.hash_fields(latest_lines(readings)), open_client(batch_id))


def index_store(open_client: Callable[[int], Callable[[], object]]) -> Store:
    """Index ``sensor``: one document per line, under an id that stays the same when it is written again."""
    return lambda readings, batch_id: write_documents(payloads.search_documents(readings, "line_id"), open_client(batch_id))


def table_store(table: KeyedTable, initial: DataFrame) -> Store:
    """Table ``(id, temp, line_id, ts)``: ``initial`` ``(id, temp)``, brought up to date by sensor."""
    def write(readings: DataFrame, batch_id: int) -> None:
        columns = ["id", "temp", "line_id", "ts"]
        # Rows without a line lose to any that has one.
        newest = lambda rows: latest_lines(rows).select(*columns)
        if table.rows(before=0) is None:
            empty = [F.lit(None).cast("bigint").alias(c) for c in ("line_id", "ts")]
            table.merge(initial.select("id", "temp", *empty), -1, newest)
        table.merge(latest_lines(readings).select(*columns), batch_id, newest)

    return write


def start_line_stores(lines: DataFrame, stores: dict[str, Store], out_dir: str, checkpoint: str, trigger=None, name=None) -> StreamingQuery:
    """Parse ``(line_id, origin, value)`` lines in order of ``line_id`` and bring every store up to date.

    Rejected lines go to ``quarantine`` with a reason. Each store leaves a record per micro-batch (``done``), so a
    batch that failed between two stores goes on with those that lack it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = ingest_lines(batch)
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        for store, update in stores.items():
            _once(batch.sparkSession, f"{out_dir}/done/{store}/{batch_id}", lambda: update(good, batch_id))
        batch.unpersist()

    return _start(lines, checkpoint, write, "append", trigger or {"availableNow": True}, name)
