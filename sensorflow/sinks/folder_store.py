"""A store client for the writers of ``sinks.writers`` that needs no server.

It takes the calls of a key-value hash and of a search index, and keeps the entries as JSON lines in a shared
folder. Each connection writes one file, which counts once the connection is closed.
"""

from __future__ import annotations

import json
import sys
import uuid
from functools import partial
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship the client to the Python workers by value, so a cluster runs it without the package on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderStore:
    """One task's connection. Entries of a higher ``version`` replace those of the same key."""

    def __init__(self, folder: str, version: int = 0):
        local = urlsplit(folder).scheme in ("", "file")
        self.files, self.root = (fs.LocalFileSystem(), urlsplit(folder).path) if local else fs.FileSystem.from_uri(folder)
        self.version = version
        self.open: dict[str, tuple] = {}

    def _add(self, name: str, entries) -> None:
        if name not in self.open:
            own = f"{self.root}/{name}/version={self.version}"
            self.files.create_dir(own, recursive=True)
            # Spark doesn't read files whose names start with an underscore.
            file = uuid.uuid4().hex
            self.open[name] = (self.files.open_output_stream(f"{own}/_{file}"), f"{own}/_{file}", f"{own}/{file}.json")
        text = "".join(json.dumps({"key": key, "value": value}) + "\n" for key, value in entries)
        self.open[name][0].write(text.encode())

    def hset_many(self, name: str, mapping: dict[str, str]) -> None:
        self._add(name, mapping.items())

    def bulk_upsert(self, index: str, documents: list[tuple[str, dict]]) -> None:
        self._add(index, documents)

    def close(self) -> None:
        for stream, written, final in self.open.values():
            stream.close()
            self.files.move(written, final)


def opener(folder: str, version: int = 0):
    """The function by which each task opens its connection."""
    return partial(FolderStore, folder, version)


def entries(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``(key, value)`` as the hash or index ``name`` holds them, documents as JSON text; none if nothing was ever written."""
    schema = "key string, value string, version bigint"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema).select("key", "value")
    return spark.read.schema(schema).json(f"{folder}/{name}").groupBy("key").agg(F.max_by("value", "version").alias("value"))
