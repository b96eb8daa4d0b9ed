"""Running totals, ranks and quantiles that no single task has to hold, against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.running import ranks, running_totals
from tidewater.operators.stats import quantile_columns


@pytest.fixture(scope="module")
def rows():
    """Most rows share one group, and most values of it are equal."""
    chance = random.Random(4)
    big = [("big", 50 if chance.random() < 0.9 else chance.randrange(1000)) for _ in range(3000)]
    return big + [(None, v) for v in (3, 1, 3, None)] + [("one", 7)]


def test_running_totals_equal_sums_in_order(spark, rows):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g string, i int, v long").repartition(6)
    found = {r.i: r.total for r in running_totals(df, ["i"], "v", "total", ["g"]).collect()}
    sums = Counter()
    for i, (g, v) in enumerate(rows):
        sums[g] += v or 0
        assert found[i] == sums[g]
    overall = running_totals(df, [F.col("i").desc()], "v", "total")
    assert overall.agg(F.max("total")).first()[0] == sum(v or 0 for _, v in rows)
    assert running_totals(df.limit(0), ["i"], "v", "total").count() == 0


@pytest.mark.parametrize("dense", [True, False])
def test_ranks_of_ties_and_nulls(spark, rows, dense):
    df = spark.createDataFrame(rows, "g string, v long")
    for r in ranks(df, "v", "place", ["g"], descending=True, dense=dense).distinct().collect():
        above = [v for g, v in rows if g == r.g and v is not None and (r.v is None or v > r.v)]
        assert r.place == 1 + (len(set(above)) if dense else len(above))


def test_quantiles_with_mostly_equal_values(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    found = {r.g: r for r in quantile_columns(df, "v", {"low": 0.03, "mid": 0.5, "high": 0.97}, ["g"]).collect()}
    for g in ("big", "one", None):
        values = [v for key, v in rows if key == g and v is not None]
        assert found[g].n == len(values)
        assert [found[g].low, found[g].mid, found[g].high] == pytest.approx(np.quantile(values, [0.03, 0.5, 0.97]))
    assert quantile_columns(df, "v", {"top": 1.0}).first().top == max(v for _, v in rows if v is not None)
