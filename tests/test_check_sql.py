"""Each job with a check SQL file returns the same rows as that SQL run in DuckDB."""

import glob
import inspect
import os

import duckdb
import pytest

from sensorflow.plans import event_time, lines, readings, streams, topics, words
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir

SQL_DIR = os.path.join(os.path.dirname(readings.__file__), "sql")
SQL_FILES = sorted(glob.glob(os.path.join(SQL_DIR, "*.sql")))
TABLES = ["readings", "reading_lines", "topic_records", "word_lines", "sensor_temp", "documents"]


def job(name):
    for mod in (readings, event_time, lines, topics, words, streams):
        fn = getattr(mod, name, None)
        if inspect.isfunction(fn):
            return fn
    raise KeyError(name)


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
def test_job_matches_check_sql(spark, folder, path):
    name = os.path.basename(path)[:-4]
    base = data_dir(folder)
    exp = rows_of(duck(base, open(path).read()))
    got = rows_of(job(name)(spark, base).collect())
    assert_same_rows(got, exp)
