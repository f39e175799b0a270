"""Writers that move payload DataFrames to their targets from the executors.

``Client`` objects come from a user-supplied factory, called once per task, so a connection is
opened where the rows are and closed when the task ends. Key-value, search-index and table
writers overwrite by key, which makes a replayed batch leave the same state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorflow.sinks.payloads import upserted_table


def _foreach_task(df: DataFrame, open_client: Callable[[], object], write_rows: Callable[[object, list], None], batch_size: int):
    def run(rows):
        client = open_client()
        try:
            buf = []
            for r in rows:
                buf.append(r.asDict())
                if len(buf) >= batch_size:
                    write_rows(client, buf)
                    buf = []
            if buf:
                write_rows(client, buf)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(run)


def write_hash(df: DataFrame, open_client, hash_name: str = "sensor_temp", field: str = "id", value: str = "temp_text", batch_size: int = 500):
    """Set ``field -> value`` in hash ``hash_name`` through ``client.hset_many(name, mapping)``.

    A Redis client wraps this as a pipeline of ``HSET`` calls. Setting a field twice leaves the
    same value, so replays are harmless; ``df`` must hold one row per field.
    """
    def write(client, rows):
        client.hset_many(hash_name, {r[field]: r[value] for r in rows})

    _foreach_task(df.select(field, value), open_client, write, batch_size)


def write_documents(df: DataFrame, open_client, index: str = "sensor", id_col: str = "doc_id", batch_size: int = 500):
    """Bulk-index rows as documents of ``index`` with ``_id`` from ``id_col`` via
    ``client.bulk_upsert(index, [(doc_id, document), ...])``; a replay overwrites the same ids."""
    cols = [c for c in df.columns if c != id_col]

    def write(client, rows):
        client.bulk_upsert(index, [(str(r[id_col]), {c: r[c] for c in cols}) for r in rows])

    _foreach_task(df, open_client, write, batch_size)


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str, key_col: str | None = None) -> None:
    """Publish ``value`` (and optionally a key) to a Kafka topic with Spark's Kafka sink.

    Needs the ``spark-sql-kafka`` package on the cluster. Delivery is at least once: a retried
    task can publish a message twice.
    """
    cols = ["value"] if key_col is None else [f"CAST({key_col} AS STRING) AS key", "value"]
    (df.selectExpr(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic).save())


def upsert_statement(table: str, staging: str, key: str, value: str, mysql: bool = False) -> str:
    """SQL that updates ``table`` from ``staging`` by key and inserts the keys it lacks.

    MySQL has no ``MERGE``; there ``table`` needs a unique index on ``key``.
    """
    if mysql:
        return (f"INSERT INTO {table} ({key}, {value}) SELECT {key}, {value} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {value} = VALUES({value})")
    return (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
            f"WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})")


def write_jdbc_upsert(latest: DataFrame, url: str, table: str, properties: dict, key: str = "id", value: str = "temp",
                      staging: str | None = None) -> None:
    """Upsert ``(key, value)`` rows into a SQL table: stage them, then one ``upsert_statement``.

    The staging table is written in parallel by Spark's JDBC writer; the statement updates rows
    whose key matches and inserts the rest, so running it twice leaves the same table. It
    runs through the JVM's JDBC driver manager on the Spark driver; no rows pass
    through Python.
    """
    staging = staging or f"{table}_staging"
    latest.select(key, value).write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = latest.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, str(v))
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_statement(table, staging, key, value, mysql=url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))))
        stmt.close()
    finally:
        conn.close()


def write_table_snapshot(current: DataFrame, latest: DataFrame, out_dir: str, key: str = "id", value: str = "temp") -> DataFrame:
    """Write the keyed table after upserting ``latest`` into ``current`` as a new Parquet snapshot.

    For targets kept as files: the result replaces nothing in place, so a failed run leaves the
    previous snapshot intact, and a replay writes the same rows.
    """
    result = upserted_table(current, latest, key, value)
    result.write.mode("overwrite").parquet(out_dir)
    return result


#: Text comes back from CSV as it was: spaces, quotes, line ends and empty strings. Nulls are a backslash and N.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "multiLine": True, "nullValue": "\\N"}


def read_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False) -> DataFrame:
    """Read back what ``append_csv`` or, with a header, ``write_csv_snapshot`` wrote."""
    return spark.read.options(**CSV_TEXT, header=header).schema(schema).csv(path)


def append_csv(df: DataFrame, out_dir: str) -> None:
    """Append rows as headerless CSV files to ``out_dir`` (an insert-only result)."""
    df.write.mode("append").options(**CSV_TEXT, header=False).csv(out_dir)


def write_csv_snapshot(df: DataFrame, out_dir: str, columns: list[str]) -> None:
    """Write a declared CSV table, matching ``df``'s columns to ``columns`` by position.

    Each write replaces the previous snapshot whole.
    """
    if len(columns) != len(df.columns):
        raise ValueError(f"table has {len(columns)} columns, result has {len(df.columns)}")
    df.toDF(*columns).write.mode("overwrite").options(**CSV_TEXT, header=True).csv(out_dir)


def console(df: DataFrame, label: str | None = None) -> None:
    """Print every row to standard output, after ``label`` when given.

    Rows come to the Spark driver one partition at a time.
    """
    for row in df.toLocalIterator():
        print(*([] if label is None else [f"{label}>"]), *row)


def console_stream(df: DataFrame, checkpoint: str, label: str | None = None, mode: str = "append"):
    """Print every row of a stream's micro-batches to standard output, as ``console`` does."""
    return df.writeStream.foreachBatch(lambda batch, _: console(batch, label)).outputMode(mode).option("checkpointLocation", checkpoint).start()


def insert_into(df: DataFrame, table_name: str, overwrite: bool = False) -> None:
    """Insert into an existing catalog table, matching columns by position, not by name."""
    df.write.insertInto(table_name, overwrite=overwrite)
