"""Corpus jobs over the stored tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sources.tables import table

from . import binary_search, decontamination, kdtree, language, licenses, neardup, packing, pii, projection_forest, quality, toxicity, whitening
from .texts import fold

SHARDS = 8
NEIGHBOURS = 10


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048, 4096 or 8192 bytes."""
    return packing.pack(table(spark, base_dir, "documents"))


def nearest_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their values, of every embedding whose id is
    divisible by 20."""
    codes = binary_search.codes(table(spark, base_dir, "embeddings")).checkpoint()
    return binary_search.search(codes, codes.where("id % 20 = 0"), NEIGHBOURS)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans."""
    docs = table(spark, base_dir, "documents")
    found = pii.find(docs, pii.fit(docs))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(told(F.col("base")), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them is held out from learning."""
    docs = table(spark, base_dir, "documents")
    model = quality.fit(docs, table(spark, base_dir, "labels").where(fold() != 0))
    scored = quality.score(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    placed = kdtree.shard(table(spark, base_dir, "documents"), shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document and all languages in it; a fifth is held out from learning."""
    docs = table(spark, base_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(fold() != 0)))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "languages")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of them is held out from learning."""
    docs = table(spark, base_dir, "documents")
    lexicon = toxicity.fit(docs, table(spark, base_dir, "labels").where(fold(folds=3) != 1))
    scored = toxicity.score(docs, lexicon)
    return scored.select("doc_id", (fold(folds=3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, small edits included."""
    return decontamination.contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return neardup.groups(table(spark, base_dir, "documents"), width=2)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every embedding whose id is divisible by 100."""
    vectors = table(spark, base_dir, "embeddings")
    return projection_forest.search(vectors, vectors.where("vec_id % 100 = 0"), projection_forest.fit(vectors, NEIGHBOURS), NEIGHBOURS)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whitening.whiten(table(spark, base_dir, "embeddings"))
