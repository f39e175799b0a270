"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that is written as Parquet and read
again as the next stage's ``docs``. All but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import decontamination, neardup, packing, pii, quality
from sensorflow.llm.texts import without
from sensorflow.session import cut_lineage
from sensorflow.sources.tables import table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels takes for junk."""
    model = quality.fit(docs, table(spark, base_dir, "labels"))
    return quality.score(docs, model, "_quality").where(F.col("_quality") >= 0.3).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    found = neardup.groups(docs, width=5).checkpoint()
    kept = without(docs, found.where(~F.col("kept")))
    repeated = found.where("kept").groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated).unionByName(once).select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontamination.contaminated(docs, table(spark, base_dir, "benchmark")))


def private_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask personal data in all texts."""
    out = pii.masked(docs, pii.fit(docs))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the texts into training sequences; each row is a piece with its bytes and its place."""
    return packing.pack(docs, payload=True)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("personal_data", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the stored documents."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, base_dir), name)
    return docs
