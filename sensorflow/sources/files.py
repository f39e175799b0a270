"""Text and CSV files as DataFrames and views, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_CSV_SCHEMA = "id string, timestamp bigint, temp double"


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``value`` per line of the text files at ``path``, read once."""
    return spark.read.text(path)


def text_landing(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` as a stream of ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def csv_file_table(spark: SparkSession, path: str, schema: str = READING_CSV_SCHEMA, view: str | None = None,
                   streaming: bool = False) -> DataFrame:
    """Headerless CSV files typed by ``schema`` and optionally registered as temporary view ``view``.

    Fields that do not fit their type become null and rows keep their place (permissive mode);
    nothing is inferred from the data.
    """
    reader = (spark.readStream if streaming else spark.read).schema(schema).option("header", "false").option(
        "mode", "PERMISSIVE"
    )
    df = reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
