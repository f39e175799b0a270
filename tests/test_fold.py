"""User-supplied aggregates against a plain fold, where order matters; rows are made up for the tests."""

import random

import pytest

from sensorflow.operators import fold


class Line:
    """Temperatures as an expression that tells in which order rows were added and states merged."""

    schema = "text string, n bigint"

    def zero(self):
        return "", 0

    def add(self, state, row):
        return f"{state[0]}{row.temp:.0f};", state[1] + 1

    def merge(self, earlier, later):
        return earlier[0] + later[0], earlier[1] + later[1]


@pytest.mark.parametrize("rows_per_bucket, fan_in", [(10_000, 64), (7, 64), (3, 2)])
def test_ordered_fold_equals_a_plain_fold(spark, monkeypatch, rows_per_bucket, fan_in):
    monkeypatch.setattr(fold, "FAN_IN", fan_in)
    rng = random.Random(1)
    rows = [(3 * i, rng.choice(["hot", "hot", "hot", "a", None]), float(rng.randrange(30))) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, id string, temp double")
    plain = {}
    for _, key, temp in rows:
        text, n = plain.get(key, ("", 0))
        plain[key] = (f"{text}{temp:.0f};", n + 1)
    assert {r.id: (r.text, r.n) for r in fold.ordered_fold(df.repartition(5), Line(), rows_per_bucket=rows_per_bucket).collect()} == plain
    whole, cut = ({tuple(r) for r in fold.longest_rise(df, rows_per_bucket=n).collect()} for n in (10_000, rows_per_bucket))
    assert whole == cut and len(whole) == 3
    assert fold.ordered_fold(df.limit(0), Line()).count() == 0
