"""Checkpointed streaming jobs.

Each ``start_*`` function starts a query that writes through ``foreachBatch`` or the file sink,
keeps its progress and state in ``checkpoint``, and can be stopped and started again at any point
without losing or repeating output: per-batch outputs are written to a folder named after the
batch id and overwritten on replay, and the file sink commits each batch once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.operators.alerts import jump_alerts, rises, with_previous
from sensorflow.operators.lateness import window_end
from sensorflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, plan_buckets
from sensorflow.operators.words import running_token_count
from sensorflow.sinks import folder_store
from sensorflow.sinks.writers import write_documents
from sensorflow.sources.lines import parse_lines
from sensorflow.streaming.keyed_table import KeyedTable
from sensorflow.streaming.processors import RisingAlert, SilenceAlert


def wait_until_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, failing loudly on error or, if one is given, timeout."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _per_batch_writer(out_dir: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{out_dir}/batch_id={batch_id}")

    return write


def _start(df: DataFrame, checkpoint: str, writer, mode: str, trigger: dict, name: str | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger).start()


def start_sensor_counts(readings: DataFrame, out_dir: str, checkpoint: str, trigger=None, name=None) -> StreamingQuery:
    """Count readings per sensor continuously; each batch writes the counts it changed."""
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(counts, checkpoint, _per_batch_writer(out_dir), "update", trigger or {"availableNow": True}, name)


def final_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after all batches: per sensor, the value from its latest batch."""
    return (
        spark.read.parquet(out_dir)
        .groupBy("id")
        .agg(F.max(F.struct("batch_id", "cnt")).alias("_m"))
        .select("id", F.col("_m.cnt").alias("cnt"))
    )


def start_line_ingest(lines: DataFrame, out_dir: str, checkpoint: str, trigger=None, name=None) -> StreamingQuery:
    """Parse landing lines continuously into ``outcome=reading`` and ``outcome=quarantine``.

    The file sink commits each micro-batch exactly once, so a restart neither loses nor
    duplicates lines.
    """
    parsed = parse_lines(lines).select(
        "line_id", "origin", "value", "id", "ts", "temp", "reason",
        F.when(F.col("reason").isNull(), F.lit("reading")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    w = (parsed.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
         .partitionBy("outcome").outputMode("append"))
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def ingested_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed readings committed by the streaming ingestion."""
    return spark.read.parquet(out_dir).where(F.col("outcome") == "reading").select("line_id", "id", "ts", "temp")


def start_late_windows(
    readings: DataFrame, out_dir: str, checkpoint: str, size: int = 5, delay_s: int = 2, lateness_s: int = 60,
    trigger=None, name=None,
) -> StreamingQuery:
    """Coldest reading per sensor and event-time window as a micro-batch stream.

    The watermark trails the largest event time by the tolerated disorder plus the allowed
    lateness and moves once per micro-batch; within it, late readings update their window and
    each batch emits the windows it changed. Older readings are dropped by Spark's watermark.
    """
    valid = readings.where(F.col("ts").isNotNull() & F.col("temp").isNotNull() & ~F.isnan("temp"))
    rt = valid.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{delay_s + lateness_s} seconds")
    best = F.min(F.struct(F.col("temp").alias("t"), F.col("seq").alias("o"), F.col("ts").alias("ts")))
    agg = rt.groupBy("id", F.window("rt", f"{size} seconds").alias("w")).agg(best.alias("_m")).select(
        "id", F.unix_seconds(F.col("w.end")).alias("window_end"),
        F.col("_m.o").alias("seq"), F.col("_m.ts").alias("ts"), F.col("_m.t").alias("temp"),
    )
    return _start(agg, checkpoint, _per_batch_writer(out_dir), "update", trigger or {"availableNow": True}, name)


def start_running_word_count(tokens: DataFrame, out_dir: str, checkpoint: str, trigger=None, name=None) -> StreamingQuery:
    """Running count per word over a token stream ``(line_id, pos, word)``.

    A batch counts its own tokens and adds each word's total of earlier batches, which a keyed table beside
    ``out_dir`` holds. A replayed batch rewrites both.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counted = running_token_count(batch)
        totals = batch.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
        table = KeyedTable(batch.sparkSession, f"{out_dir}-totals", ["word"])
        before = table.near(totals, batch_id)
        if before is not None:
            counted = counted.join(before, "word", "left").withColumn("cnt", F.col("cnt") + F.coalesce("total", F.lit(0)))
        counted.select("line_id", "pos", "word", "cnt").write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        table.merge(totals, batch_id, lambda rows: rows.groupBy("word").agg(F.sum("total").alias("total")))
        batch.unpersist()

    return _start(tokens, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def start_jump_alerts(readings: DataFrame, out_dir: str, checkpoint: str, order: str = "seq", threshold: float = 10.0,
                      trigger=None, name=None) -> StreamingQuery:
    """Jump alerts per sensor over a reading stream that delivers each sensor's readings in ``order``.

    A keyed table beside ``out_dir`` holds each sensor's last reading, which goes before those of the next batch. A
    replayed batch rewrites both.
    """
    latest = lambda rows: rows.groupBy("id").agg(F.max(order).alias(order), F.max_by("temp", order).alias("temp")).select(order, "id", "temp")

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.select(order, "id", "temp").persist()
        table = KeyedTable(batch.sparkSession, f"{out_dir}-last", ["id"])
        before = table.near(own, batch_id)
        # A sensor's carried reading comes first, so it raises no alert again.
        jump_alerts(own if before is None else own.unionByName(before), threshold, order=order).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        table.merge(latest(own), batch_id, latest)
        own.unpersist()

    return _start(readings, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def start_latest_upsert(readings: DataFrame, table_dir: str, checkpoint: str, order: str = "seq",
                        initial: DataFrame | None = None, trigger=None, name=None) -> StreamingQuery:
    """Keep a keyed table ``(id, temp, order)`` current with the latest reading per id.

    Each batch merges its latest readings into the buckets of their ids (the higher ``order`` wins); a replayed
    batch leaves the same table. ``initial`` ``(id, temp)`` is the content before the first batch; its rows lose to
    any reading of the same id.
    """
    def latest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("id").agg(F.max(F.struct(F.col(order).alias("o"), F.col("temp").alias("t"))).alias("_m"))
        return best.select("id", F.col("_m.o").alias(order), F.col("_m.t").alias("temp"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, table_dir, ["id"])
        if initial is not None and table.rows(before=0) is None:
            table.merge(initial.select("id", F.lit(None).cast("bigint").alias(order), "temp"), -1, latest)
        table.merge(latest(batch), batch_id, latest)

    return _start(readings, checkpoint, merge, "append", trigger or {"availableNow": True}, name)


def _latest_snapshot(spark: SparkSession, table_dir: str, before: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(name.split("=", 1)[1])
            if b < before:
                ids.append(b)
    if not ids:
        return None
    return spark.read.parquet(f"{table_dir}/batch_id={max(ids)}")


def run_available(start_fn, *args, timeout_s: float | None = None, **kwargs) -> None:
    """Start a job with an ``availableNow`` trigger and wait until it has consumed its input."""
    q = start_fn(*args, **kwargs)
    wait_until_done(q, timeout_s)


def poll_progress(query: StreamingQuery, rows: int, timeout_s: float = 120.0) -> None:
    """Wait until a running query has processed at least ``rows`` input rows."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = sum(p.get("numInputRows", 0) for p in query.recentProgress)
        if done >= rows:
            return
        time.sleep(0.2)
    raise TimeoutError("query made no progress")


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete batch folder below ``table_dir``."""
    return _latest_snapshot(spark, table_dir, before=1 << 62)


COORDINATES = ["topic", "partition", "offset"]


def _first_deliveries(batch: DataFrame, batch_id: int, accepted_dir: str) -> DataFrame:
    """The records of a micro-batch that no earlier one accepted, each once.

    ``accepted_dir`` has the coordinates of accepted records by batch. Only the batch's own range of
    offsets is read from it, so a redelivery is recognised however late it comes.
    """
    fresh = batch.dropDuplicates(COORDINATES)
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    if low is None or _latest_snapshot(batch.sparkSession, accepted_dir, before=batch_id) is None:
        return fresh
    seen = batch.sparkSession.read.parquet(accepted_dir).where((F.col("batch_id") < batch_id) & F.col("offset").between(low, high))
    return fresh.join(seen.select(*COORDINATES), COORDINATES, "left_anti")


def start_topic_text(records: DataFrame, out_dir: str, checkpoint: str, topic_name: str = "testsensor",
                     trigger=None, name=None) -> StreamingQuery:
    """Forward a topic's records as text, each once, continuously; a replayed batch rewrites its own output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        own = _first_deliveries(batch.where(F.col("topic") == topic_name), batch_id, out_dir)
        text = own.select(*COORDINATES, F.col("value").cast("string").alias("value"))
        text.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(records, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def start_topic_counts(records: DataFrame, out_dir: str, checkpoint: str, topic_name: str = "sensor",
                       open_client=None, trigger=None, name=None) -> StreamingQuery:
    """Count parsed CSV readings per sensor from a topic, each record once, continuously.

    Each batch stores the coordinates of its new records (``accepted``), adds its counts to those of earlier batches
    in a keyed table (``counts``) and writes a document for each sensor it changed to index ``sensor``. ``open_client``
    takes the batch's number and gives the function that opens a task's connection; by default the index is the folder
    ``stores``. A replayed batch rewrites all three.
    """
    from sensorflow.sources.topics import parse_csv_values

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = _first_deliveries(batch.where(F.col("topic") == topic_name), batch_id, f"{out_dir}/accepted")
        own.select(*COORDINATES, "value").write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}")
        own = spark.read.parquet(f"{out_dir}/accepted/batch_id={batch_id}")
        counts = parse_csv_values(own).where(F.col("reason").isNull()).groupBy("id").agg(F.count(F.lit(1)).alias("count"))
        table = KeyedTable(spark, f"{out_dir}/counts", ["id"])
        changed = table.merge(counts, batch_id, lambda rows: rows.groupBy("id").agg(F.sum("count").alias("count")))
        client = open_client(batch_id) if open_client else folder_store.opener(f"{out_dir}/stores", batch_id)
        write_documents(changed, client, "sensor", "id")

    return _start(records, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def final_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(id, count)`` as the documents of the index in ``out_dir`` tell them."""
    count = F.from_json("value", "count bigint")["count"]
    return folder_store.entries(spark, f"{out_dir}/stores", "sensor").select(F.col("key").alias("id"), count.alias("count"))


def start_rising_alerts(readings: DataFrame, out_dir: str, checkpoint: str, interval_s: int = 10, clock: str = "arrived",
                        trigger=None, name=None) -> StreamingQuery:
    """Rising alerts per sensor over a reading stream, with the arrival column as the clock."""
    valid = readings.where(F.col("temp").isNotNull() & ~F.isnan("temp")).withWatermark(clock, "0 seconds")
    out = valid.groupBy("id").transformWithStateInPandas(
        RisingAlert(interval_s * 1000, clock=clock), "id string, fire_time timestamp", "append", "EventTime"
    )
    return _start(out, checkpoint, _per_batch_writer(out_dir), "append", trigger or {"availableNow": True}, name)


def start_topic_window_stats(records: DataFrame, out_dir: str, checkpoint: str, size: int = 10, topic_name: str = "sensor",
                             trigger=None, name=None) -> StreamingQuery:
    """Count and mean temperature per sensor and event-time window, from topic to topic, continuously.

    Each batch stores the coordinates of its new records (``accepted``) and the rejected ones with a reason
    (``quarantine``), adds its good readings to the windows they belong to, however late they are, and
    publishes the windows it changed (``messages``): ``key`` has id and window end, ``value`` count and mean.
    Totals live in a keyed table (``windows``), so a batch rewrites only the buckets of its own windows. A
    replayed batch rewrites its own output.
    """
    from sensorflow.operators.lateness import window_end
    from sensorflow.sources.topics import parse_csv_values

    totals = [F.sum("cnt").alias("cnt"), F.sum("total").alias("total")]
    keys = ["id", "window_end"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = _first_deliveries(batch.where(F.col("topic") == topic_name), batch_id, f"{out_dir}/accepted")
        own.select(*COORDINATES, "value").write.mode("overwrite").parquet(f"{out_dir}/accepted/batch_id={batch_id}")
        parsed = parse_csv_values(spark.read.parquet(f"{out_dir}/accepted/batch_id={batch_id}"))
        parsed = parsed.withColumn("window_end", window_end("reading_ts", size))
        # The last window of the 64-bit range has no end.
        beyond = F.col("reading_ts") > F.lit((1 << 63) - 1 - (1 << 63) % size)
        parsed = parsed.withColumn("reason", F.coalesce("reason", F.when(beyond, F.lit("no_window"))))
        bad = parsed.where(F.col("reason").isNotNull()).select(*COORDINATES, F.col("value").cast("string").alias("value"), "reason")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        changes = parsed.where(F.col("reason").isNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"), F.sum("temp").alias("total"))
        table = KeyedTable(spark, f"{out_dir}/windows", keys)
        changed = table.merge(changes, batch_id, lambda rows: rows.groupBy(*keys).agg(*totals))
        message = [F.to_json(F.struct(*keys)).alias("key"), F.to_json(F.struct("cnt", (F.col("total") / F.col("cnt")).alias("avg_temp"))).alias("value")]
        changed.select(*message).write.mode("overwrite").parquet(f"{out_dir}/messages/batch_id={batch_id}")

    return _start(records, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def final_window_stats(spark: SparkSession, out_dir: str, view: str = "window_stats") -> DataFrame:
    """``id, window_end, cnt, avg_temp`` as the last message of each key tells them, also as the SQL view ``view``."""
    last = spark.read.parquet(f"{out_dir}/messages").groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    key, value = F.from_json("key", "id string, window_end bigint"), F.from_json("value", "cnt bigint, avg_temp double")
    last.select(key.alias("k"), value.alias("v")).select("k.*", "v.*").createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, window_end, cnt, avg_temp FROM {view}")


def start_sensor_alerts(readings: DataFrame, out_dir: str, checkpoint: str, interval_s: int = 10, threshold: float = 10.0,
                        clock: str = "arrived", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, trigger=None, name=None) -> StreamingQuery:
    """Jump and rising alerts from one stream that delivers readings in order of arrival.

    A keyed table in ``checkpoint`` holds each sensor's last reading and the deadline that is set (``fire_time``). A
    deadline fires in the batch whose readings reach it, whichever sensor they are from. A batch is cut into ranges of
    ``rows_per_bucket`` readings, so no task holds all that a busy sensor sent. A replayed batch rewrites alerts and table.
    """
    interval = F.make_dt_interval(secs=F.lit(interval_s))
    state = ["id", "seq", "temp", clock, "fire_time"]

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.where(F.col("temp").isNotNull() & ~F.isnan("temp")).select("id", "seq", "temp", clock)
        own = own.withColumn("since", F.lit(None).cast("struct<rise: timestamp>"))
        table = KeyedTable(batch.sparkSession, sensor_state(checkpoint), ["id"])
        before = table.rows(batch_id)
        reached = None
        if before is not None:
            reached = before.agg(F.max(F.unix_micros(clock))).first()[0]
            # A sensor's carried reading comes first and stands for all before it.
            own = own.unionByName(before.select("id", "seq", "temp", clock, F.struct((F.col("fire_time") - interval).alias("rise")).alias("since")))
        plan = plan_buckets(own, "seq", rows_per_bucket)
        # Jumps, deadlines and last readings all come from these rows.
        own = with_previous(own, plan=plan).persist()
        now = own.agg(F.max(F.unix_micros(clock))).first()[0]
        at = lambda micros: F.timestamp_micros(F.lit(micros).cast("bigint"))
        fires = F.col("fire_time") <= F.coalesce("fall_time", at(now))
        if reached is not None:
            fires &= F.col("fire_time") > at(reached)
        # Deadlines that fire, and one at most for each sensor that stays set.
        found = rises(own, interval_s, clock=clock, plan=plan, since="since", previous="prev_temp").withColumn("fires", fires)
        found = found.where(F.col("fires") | F.col("fall_time").isNull()).persist()
        jumps = own.where(F.col("since").isNull() & (F.abs(F.col("temp") - F.col("prev_temp")) >= threshold))
        jumps = jumps.select(F.lit("jump").alias("kind"), "id", F.col(clock).alias("alert_time"), "seq", "prev_temp", "temp")
        jumps.unionByName(_rise_rows(found.where("fires"))).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        last = own.groupBy("id").agg(F.max("seq").alias("seq"), *[F.max_by(c, "seq").alias(c) for c in ("temp", clock)], F.max_by(F.col("since").isNull(), "seq").alias("new"))
        # Sensors without a new reading keep their row.
        last = last.where("new").join(found.where(F.col("fall_time").isNull()).select("id", "fire_time"), "id", "left").select(*state)
        table.merge(last, batch_id, lambda rows: rows.groupBy("id").agg(F.max_by(F.struct(*state[1:]), "seq").alias("s")).select("id", "s.*"))
        for df in (found, own):
            df.unpersist()

    return _start(readings, checkpoint, write, "append", trigger or {"availableNow": True}, name)


def sensor_state(checkpoint: str) -> str:
    """Where the last readings and deadlines of ``start_sensor_alerts`` lie."""
    return f"{checkpoint}/sensors"


def _rise_rows(deadlines: DataFrame) -> DataFrame:
    nothing = [F.lit(None).cast(kind).alias(c) for c, kind in (("seq", "bigint"), ("prev_temp", "double"), ("temp", "double"))]
    return deadlines.select(F.lit("rise").alias("kind"), "id", F.col("fire_time").alias("alert_time"), *nothing)


def all_sensor_alerts(spark: SparkSession, out_dir: str, checkpoint: str, clock: str = "arrived") -> DataFrame:
    """All alerts of a finished input: those given out, and the deadlines that no reading has reached yet."""
    raised = spark.read.parquet(out_dir).drop("batch_id")
    state = KeyedTable(spark, sensor_state(checkpoint), ["id"]).rows()
    if state is None:
        return raised
    due = state.join(F.broadcast(state.agg(F.max(clock).alias("_reached"))), F.col("fire_time") > F.col("_reached"))
    return raised.unionByName(_rise_rows(due))


def start_silence_alerts(readings: DataFrame, out_dir: str, checkpoint: str, silence_s: int = 60, clock: str = "arrived",
                         trigger=None, name=None) -> StreamingQuery:
    """Alert for each sensor that isn't seen for ``silence_s`` seconds, over a stream in order of arrival.

    Pending timers are kept in the checkpoint, so each alert goes out once, also after a restart.
    """
    seen = readings.select("id", clock).withWatermark(clock, "1 millisecond")
    out = seen.groupBy("id").transformWithStateInPandas(SilenceAlert(silence_s * 1000, clock), SilenceAlert.schema, "append", "EventTime")
    return _start(out, checkpoint, _per_batch_writer(out_dir), "append", trigger or {"availableNow": True}, name)


def all_silence_alerts(spark: SparkSession, out_dir: str, checkpoint: str, until: DataFrame, silence_s: int = 60) -> DataFrame:
    """``id, last_seen, alert_time, back_at`` of each silence of a finished input.

    Timers that still wait in the checkpoint count if they are due by the one time in ``until``.
    """
    raised = spark.read.parquet(out_dir).select("id", "last_seen", "back_at")
    state = spark.read.format("statestore").option("stateVarName", "seen").load(checkpoint).where("value.reported = 0")
    last = F.timestamp_micros("value.last_seen")
    silence = F.make_dt_interval(secs=F.lit(silence_s))
    due = state.where(last + silence <= F.lit(until.first()[0])).select("key.id", last.alias("last_seen"), F.lit(None).cast("timestamp").alias("back_at"))
    whole = raised.unionByName(due).groupBy("id", "last_seen").agg(F.max("back_at").alias("back_at"))
    return whole.select("id", "last_seen", (F.col("last_seen") + silence).alias("alert_time"), "back_at")
