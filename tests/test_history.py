"""Ordered history files and correlations of all pairs, against plain Python and NumPy."""

import datetime as dt
import glob
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlewick.operators import correlation as C
from series_data import T0


@pytest.mark.parametrize("width", [3, 256])
def test_correlations_equal_numpy(spark, monkeypatch, width):
    monkeypatch.setattr(C, "BLOCK_SERIES", width)
    draw = np.random.default_rng(2)
    times = [T0 + dt.timedelta(hours=int(h)) for h in draw.choice(20_000, 60, replace=False)]  # over two years
    base = draw.normal(0, 0.01, 60)
    series = {n: base * draw.normal() + draw.normal(0, 0.01, 60) for n in ["a", "B", "é", "zz", "c", "d", "e"]}
    series["flat"] = np.where(np.arange(60) < 50, 0.1, base)
    series["steep"] = 5.0 + base / 1e6
    gaps = {n: draw.random(60) < 0.3 for n in series}
    gaps["flat"] = np.arange(60) >= 50   # one value wherever it is there
    gaps["rare"], series["rare"] = np.arange(60) != 7, base
    rows = [(n, t, None if gap else float(v)) for n in series for t, v, gap in zip(times, series[n], gaps[n])]
    found = C.correlations(spark.createDataFrame(rows, "s string, t timestamp, v double"), "s", "t", "v")
    found = {(r.a, r.b): (r.n, r.correlation) for r in found.collect()}
    names = sorted(series)
    expected = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = ~gaps[a] & ~gaps[b]
            if both.sum() >= 2:
                expected[a, b] = both.sum(), None if "flat" in (a, b) else np.corrcoef(series[a][both], series[b][both])[0, 1]
    assert found.keys() == expected.keys()
    for pair, (n, r) in expected.items():
        assert found[pair] == (n, None if r is None else pytest.approx(r, abs=1e-7))


def test_pairs_are_finished_where_they_are_summed(spark):
    rows = spark.createDataFrame([("a", T0, 1.0), ("b", T0, 2.0)], "s string, t timestamp, v double")
    plan = C.correlations(rows, "s", "t", "v")._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "FlatMapGroupsInArrow"  # nothing gathers the parts of a pair afterwards
