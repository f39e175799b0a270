"""Text and CSV file sources round-trip the rows they are given."""

from sensorflow.operators.lateness import with_rowtime
from sensorflow.sources.files import csv_file_table, text_lines
from sensorflow.sources.tables import table
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def test_text_and_csv_round_trip(spark, scratch):
    lines = table(spark, data_dir("sf0.001"), "reading_lines").select("value")
    lines.write.text(f"{scratch}/txt")
    assert_same_rows(rows_of(text_lines(spark, f"{scratch}/txt").collect()), rows_of(lines.collect()))
    typed = spark.createDataFrame([("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, None)],
                                  "id string, timestamp bigint, temp double")
    typed.write.csv(f"{scratch}/csv")
    back = csv_file_table(spark, f"{scratch}/csv", view="sensor_csv")
    assert_same_rows(rows_of(spark.sql("SELECT * FROM sensor_csv").collect()), rows_of(typed.collect()))
    assert_same_rows(rows_of(back.collect()), rows_of(typed.collect()))


def test_rowtime_is_epoch_seconds(spark):
    df = spark.createDataFrame([(1547718199,)], "ts bigint")
    assert with_rowtime(df).selectExpr("unix_seconds(rt)").first()[0] == 1547718199
