"""A keyed table that micro-batches keep current, in hash buckets of which each rewrites only those it touches.

A batch writes the new content of its buckets below ``batch_id=<n>/bucket=<k>``. A bucket's current content is that of
the latest earlier batch that wrote it, so a replayed batch reads what it read the first time and replaces its own
output. Superseded versions stay until the retention policy of the folder removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """The table in ``folder``, with one row for each value of ``keys``."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], buckets: int = 64):
        self.spark, self.folder, self.keys, self.buckets = spark, folder, keys, buckets

    def _versions(self, before: int) -> dict[int, str]:
        """The folder with the current content of each bucket that has any."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        if not fs.exists(path):
            return found
        batches = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path) if s.getPath().getName().startswith("batch_id=")]
        for batch in sorted(b for b in batches if b < before):
            own = jvm.org.apache.hadoop.fs.Path(path, f"batch_id={batch}")
            if fs.exists(jvm.org.apache.hadoop.fs.Path(own, "_SUCCESS")):
                names = [s.getPath().getName() for s in fs.listStatus(own)]
                found |= {int(n.split("=")[1]): f"{self.folder}/batch_id={batch}/{n}" for n in names if n.startswith("bucket=")}
        return found

    def rows(self, before: int = 1 << 62, buckets: set[int] | None = None) -> DataFrame | None:
        """The content before a batch, of all buckets or some; nothing if there is none yet."""
        paths = [path for bucket, path in self._versions(before).items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def near(self, rows: DataFrame, before: int) -> DataFrame | None:
        """The content before a batch of the buckets that the keys of ``rows`` fall into."""
        return self.rows(before, {r.bucket for r in rows.select(self._bucket().alias("bucket")).distinct().collect()})

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Put ``changes`` into the table as batch ``batch_id`` and return the new rows of their keys.

        ``combine`` takes old and new rows together, with the columns of the table, and leaves one for each key.
        """
        changes = changes.withColumn("bucket", self._bucket()).persist()
        touched = {r.bucket for r in changes.select("bucket").distinct().collect()}
        old = self.rows(batch_id, touched)
        whole = changes.drop("bucket") if old is None else old.unionByName(changes.drop("bucket"))
        path = f"{self.folder}/batch_id={batch_id}"
        # One task and file for each bucket; buckets hold about as many keys each.
        combine(whole).withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(path)
        same = [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in self.keys]
        keys = changes.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
        # Only written files are read from here on.
        new = self.rows(batch_id + 1, touched)
        return (new.join(keys, same, "left_semi") if new is not None else changes.drop("bucket")).select(*[c for c in changes.columns if c != "bucket"])
