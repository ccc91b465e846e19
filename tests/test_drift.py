"""Drift statistics on small made-up samples."""

import math

import pytest
from pyspark.sql import functions as F


def samples(spark, ref, cur, feature="price"):
    rows = [("reference", feature, float(v)) for v in ref] + [("current", feature, float(v)) for v in cur]
    return spark.createDataFrame(rows, "side string, feature string, value double")


FEATURES = ["price", "rsi", "sma_5", "volatility_5", "momentum_5"]
COLUMNS = ", ".join(f"{f} double" for f in FEATURES)


def test_baseline_ranges_do_not_change_distances(spark):
    import random

    from candlewick.functions import baselines as B

    draw = random.Random(8)
    reference = [round(draw.gauss(0, 1), 2) for _ in range(500)]
    current = [(w, round(draw.gauss(w, 1), 1)) for w in range(3) for _ in range(30)]
    counted = lambda rows, names, *keys: spark.createDataFrame(rows, names).groupBy(*keys, "value").agg(F.count("*").alias("n"))
    counts = counted([("f", v) for v in reference], "feature string, value double", "feature")
    samples = counted([("f", *r) for r in current], "feature string, w int, value double", "feature", "w")
    one, many = ({r.w: r for r in B.compared(B.cumulative(counts, ["feature"], k), samples, ["feature"], ["w"], k).collect()}
                 for k in (1, 16))
    for w in range(3):
        assert one[w].wasserstein == pytest.approx(many[w].wasserstein) and one[w].ks_statistic == many[w].ks_statistic
