"""Sink payloads, writers with file-backed fake clients, and replay safety."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.text import number_text
from sensorflow.plans import readings
from sensorflow.sinks import folder_store, payloads, writers
from sensorflow.sources.lines import ingest_lines
from sensorflow.sources.tables import readings as read_readings
from sensorflow.sources.tables import valid_readings
from tests.conftest import data_dir


def test_number_text_matches_sensor_format(spark):
    df = spark.createDataFrame([(30.0,), (-3.2,), (1e7,), (0.001,), (0.0001,), (float("nan"),), (None,)], "d double")
    got = [r[0] for r in df.select(number_text("d")).collect()]
    assert got == ["30.0", "-3.2", "1.0E7", "0.001", "1.0E-4", "NaN", None]


def test_reading_text_and_csv_payloads(spark):
    df = spark.createDataFrame([(1, "sensor_1", 1547718199, 35.8), (2, "x", None, None)], "seq bigint, id string, ts bigint, temp double")
    got = dict((r[0], r[1]) for r in payloads.reading_text(df).collect())
    assert got[1] == "SensorReading{id='sensor_1', timeStamp=1547718199, temperature=35.8}"
    assert got[2] == "SensorReading{id='x', timeStamp=null, temperature=null}"
    t = spark.createDataFrame([(0, 5, "sensor_6", 30.0)], "partition int, offset bigint, id string, temp double")
    assert payloads.id_temp_csv(t).collect()[0]["value"] == "sensor_6,30.0"


def test_search_documents_have_stable_ids(spark):
    df = spark.createDataFrame([(1, "a", 5, 1.5), (2, "a", 6, 2.5)], "seq bigint, id string, ts bigint, temp double")
    a = {r["seq"]: r["doc_id"] for r in payloads.search_documents(df).collect()}
    b = {r["seq"]: r["doc_id"] for r in payloads.search_documents(df).collect()}
    assert a == b and a[1] != a[2]
    row = payloads.search_documents(df).where("seq = 1").collect()[0]
    assert (row["temperature"], row["time"]) == ("1.5", "5")


class FileHash:
    """A made-up key-value store backed by one JSON file per hash, standing in for a real client."""

    def __init__(self, folder):
        self.folder = folder

    def hset_many(self, name, mapping):
        path = os.path.join(self.folder, f"{name}-{os.getpid()}-{id(self)}.json")
        with open(path, "a") as fh:
            fh.write(json.dumps(mapping) + "\n")


def _read_hash(folder):
    out = {}
    for f in sorted(os.listdir(folder)):
        for line in open(os.path.join(folder, f)):
            out.update(json.loads(line))
    return out


def test_hash_writer_replay_leaves_same_state(spark, scratch):
    df = spark.createDataFrame([("a", "1.0"), ("b", "2.5")], "id string, temp_text string").repartition(2)
    writers.write_hash(df, lambda: FileHash(scratch))
    first = _read_hash(scratch)
    writers.write_hash(df, lambda: FileHash(scratch))
    assert _read_hash(scratch) == first == {"a": "1.0", "b": "2.5"}


class FileIndex:
    """A made-up search index backed by JSON lines, standing in for a bulk-indexing client."""

    def __init__(self, folder):
        self.folder = folder

    def bulk_upsert(self, index, docs):
        with open(os.path.join(self.folder, f"{index}-{os.getpid()}-{id(self)}.jsonl"), "a") as fh:
            for doc_id, doc in docs:
                fh.write(json.dumps([doc_id, doc]) + "\n")


def test_document_writer_upserts_by_id(spark, scratch):
    df = spark.createDataFrame([("a", 3), ("b", 4)], "id string, count bigint").withColumn("doc_id", F.col("id"))
    writers.write_documents(df, lambda: FileIndex(scratch))
    writers.write_documents(df, lambda: FileIndex(scratch))
    docs = {}
    for f in os.listdir(scratch):
        for line in open(os.path.join(scratch, f)):
            k, v = json.loads(line)
            docs[k] = v
    assert docs == {"a": {"id": "a", "count": 3}, "b": {"id": "b", "count": 4}}


def test_upserted_table_updates_inserts_and_keeps(spark):
    cur = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "id string, temp double")
    new = spark.createDataFrame([("a", 9.0), ("d", 4.0)], "id string, temp double")
    got = {r[0]: r[1] for r in payloads.upserted_table(cur, new).collect()}
    assert got == {"a": 9.0, "b": None, "c": 3.0, "d": 4.0}
    again = {r[0]: r[1] for r in payloads.upserted_table(payloads.upserted_table(cur, new), new).collect()}
    assert again == got


def test_csv_snapshot_and_append(spark, scratch):
    df = spark.createDataFrame([("s", 2, 20.5)], "id string, cnt bigint, avg_temp double")
    writers.write_csv_snapshot(df, f"{scratch}/snap", ["id", "count", "temperature"])
    writers.write_csv_snapshot(df, f"{scratch}/snap", ["id", "count", "temperature"])
    back = spark.read.option("header", "true").csv(f"{scratch}/snap")
    assert back.columns == ["id", "count", "temperature"] and back.count() == 1
    with pytest.raises(ValueError):
        writers.write_csv_snapshot(df, f"{scratch}/bad", ["id", "count"])
    writers.append_csv(df.select("id", "avg_temp"), f"{scratch}/app")
    writers.append_csv(df.select("id", "avg_temp"), f"{scratch}/app")
    assert spark.read.csv(f"{scratch}/app").count() == 2


def test_ingest_quarantines_every_bad_line(spark):
    # Lines made up for the test, covering each way a line can fail.
    rows = [(1, "file", "s,1,2.5,extra"), (2, "file", "s, 1,2.5"), (3, "file", "s,1"), (4, "file", "s,x,2.5"),
            (5, "file", "s,1.5,2.5"), (6, "file", "s,1,NaN"), (7, "file", ""), (8, "file", "   "),
            (9, "feed", "s,1700000000999,1e1"), (10, "file", "s;1;2"), (11, "file", "s,1,Infinity"), (12, "feed", "s,-1,1")]
    lines = spark.createDataFrame(rows, "line_id bigint, origin string, value string")
    good, bad = ingest_lines(lines)
    g = {r[0]: (r[1], r[2], r[3]) for r in good.collect()}
    assert g == {1: ("s", 1, 2.5), 2: ("s", 1, 2.5), 9: ("s", 1700000000, 10.0), 12: ("s", -1, 1.0)}
    assert sorted(r[0] for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 10, 11]


def test_write_ingested_one_pass_covers_every_line(spark, scratch):
    from sensorflow.sources.lines import write_ingested
    from sensorflow.sources.tables import table

    lines = table(spark, data_dir("odd"), "reading_lines")
    write_ingested(lines, f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == lines.count()
    assert back.select("line_id").distinct().count() == lines.count()


def test_csv_text_comes_back_as_it_was(spark, scratch):
    df = spark.createDataFrame([(" a ", 1.5), ('q"\\', None), ("", 8.41e21), (None, 0.1), ("x,\ny", -0.0)], "id string, temp double")
    writers.append_csv(df, f"{scratch}/text")
    assert sorted(map(str, writers.read_csv(spark, f"{scratch}/text", df.schema).collect())) == sorted(map(str, df.collect()))


def test_console_prints_every_row(spark, capsys):
    writers.console(spark.range(50), "n")
    assert capsys.readouterr().out.split("\n") == [f"n> {i}" for i in range(50)] + [""]


def test_merge_statement_updates_and_inserts():
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE t AS SELECT 'a' id, 1.0 temp; CREATE TABLE s AS SELECT * FROM (VALUES ('a', 2.0), ('b', 3.0)) v(id, temp)")
    for _ in range(2):
        con.execute(writers.upsert_statement("t", "s", "id", "temp"))
        assert con.execute("FROM t ORDER BY id").fetchall() == [("a", 2), ("b", 3)]
    assert "ON DUPLICATE KEY UPDATE temp" in writers.upsert_statement("t", "s", "id", "temp", mysql=True)


def test_hash_and_index_hold_what_was_written(spark):
    base = data_dir("sf0.001")
    valid = valid_readings(read_readings(spark, base))
    latest = {r.id: r.temp for r in valid.groupBy("id").agg(F.max_by("temp", "seq").alias("temp")).collect()}
    got = readings.latest_temp_hash(spark, base).collect()
    assert len(got) == len(latest) and {r.id: float(r.temp_text) for r in got} == latest
    documents = {tuple(r) for r in readings.readings_search_docs(spark, base).collect()}
    assert {(s, i, float(t), int(at)) for s, i, t, at in documents} == {(r.seq, r.id, r.temp, r.ts) for r in valid.collect()}


def test_a_later_version_of_an_entry_counts(spark, scratch):
    for version, text in ((2, "new"), (1, "old")):
        client = folder_store.opener(scratch, version)()
        client.hset_many("names", {"a,\n\"é": text})
        client.close()
    unfinished = folder_store.opener(scratch, 3)()
    unfinished.hset_many("names", {"b": "never closed"})
    assert [tuple(r) for r in folder_store.entries(spark, scratch, "names").collect()] == [("a,\n\"é", "new")]
    assert folder_store.entries(spark, scratch, "none").count() == 0


def test_documents_are_encoded_once(spark, scratch):
    """Made-up documents. They come back as the JSON text they were, also from entries that hold such text."""
    documents = {"a": {"seq": 1 << 62, "id": 'q"\\ü\n', "temperature": None}, "b": {"id": "", "at": float("nan")}, "c": {}}
    client = folder_store.opener(scratch)()
    client.bulk_upsert("sensor", list(documents.items()))
    client.hset_many("sensor", {"d": json.dumps({"id": "as text"})})
    client.close()
    [name] = os.listdir(f"{scratch}/sensor/version=0")
    with open(f"{scratch}/sensor/version=0/{name}") as lines:
        assert [type(json.loads(line)["value"]) for line in lines] == [dict, dict, dict, str]
    got = {r.key: r.value for r in folder_store.entries(spark, scratch, "sensor").collect()}
    assert got == {key: json.dumps(document) for key, document in documents.items()} | {"d": '{"id": "as text"}'}
