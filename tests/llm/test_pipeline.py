"""The corpus pipeline from end to end."""

import corpus_pipeline
from sensorflow.sources.tables import table
from tests.conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark):
    base = data_dir("odd")
    docs = table(spark, base, "documents")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= n
        n = docs.count()


def test_pipeline_takes_no_rows(spark, scratch):
    base = data_dir("odd")
    for name in ("documents", "labels", "benchmark"):
        table(spark, base, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
