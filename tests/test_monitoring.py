"""Laws of the scoring-log and store aggregates on made-up rows."""

import datetime as dt

import pytest

from candlewick.operators import monitoring as M
from candlewick.sources import points as P

T0 = dt.datetime(2026, 3, 1)
LOG = ("log_id long, processed_at timestamp, crypto_id string, outcome string, latency_s double, "
       "model_variant string, prediction_label string")


def log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_ab_ratio_without_traffic(spark):
    out = {r.variant: (r.n, r.share) for r in M.ab_ratio(log(spark, [(1, T0, "a", "unscored", 0.1, None, None)])).collect()}
    assert out == {"champion": (0, 0.0), "challenger": (0, 0.0), "total": (0, 0.0)}


def test_histogram_is_cumulative(spark):
    rows = [(i, T0, "a", "scored", v, "champion", "UP") for i, v in enumerate([0.005, 0.01, 0.2, 0.7, 3.0])]
    out = [r.bucket_count for r in M.latency_histogram(log(spark, rows)).collect()]
    assert out == [2, 2, 2, 2, 3, 3, 4, 5]


def test_prediction_shares_sum_to_one(spark):
    rows = [(i, T0, a, "scored", 0.1, "champion", lab) for i, (a, lab) in
            enumerate([("a", "UP"), ("a", "UP"), ("b", "DOWN"), (None, "UNKNOWN"), ("b", "UP")])]
    rows.append((9, T0, "c", "rejected", 0.1, None, None))
    out = M.prediction_counts(log(spark, rows)).collect()
    labels = [r for r in out if r.level == "label"]
    assert sum(r.share for r in labels) == pytest.approx(1.0)
    assert {(r.prediction_label, r.crypto_id, r.n) for r in out if r.level == "asset"} == {
        ("UP", "a", 2), ("DOWN", "b", 1), ("UNKNOWN", None, 1), ("UP", "b", 1)}


def test_trailing_latency_windows(spark):
    rows = [(1, T0 + dt.timedelta(seconds=1), "a", "scored", 0.04, None, None),
            (2, T0 + dt.timedelta(seconds=16), "a", "scored", 0.2, None, None)]
    out = {r.sample_time: (r.n, r.mean_latency) for r in M.trailing_latency(log(spark, rows)).collect()}
    assert out[T0 + dt.timedelta(seconds=15)] == (1, 0.04)
    assert out[T0 + dt.timedelta(seconds=30)] == (2, pytest.approx(0.12))
    assert len(out) == 21 and out[T0 + dt.timedelta(minutes=5)] == (2, pytest.approx(0.12))


def test_pivot_prefers_price_measurement_and_round_trips(spark):
    rows = [(T0, "crypto_price", "a", "rsi", 40.0, None), (T0, "crypto_indicators", "a", "rsi", 41.0, None),
            (T0, "crypto_indicators", "a", "sma_5", 5.0, None), (T0, "crypto_price", "a", "model_variant", None, "champion"),
            (T0, "crypto_price", "a", "price", 10.0, None), (T0, "crypto_price", "a", "price", 10.0, None),
            (T0, "crypto_price", "a", "other", 1.0, None)]
    pts = spark.createDataFrame(rows, "point_time timestamp, measurement string, crypto_id string, field_name string, "
                                      "num_value double, text_value string")
    wide = P.pivot_points(pts)
    r = wide.first()
    assert (r.rsi, r.sma_5, r.price, r.model_variant, r.market_cap) == (40.0, 5.0, 10.0, "champion", None)
    back = {(x.field_name, x.num_value, x.text_value) for x in P.unpivot_points(wide).collect()}
    assert back == {("rsi", 40.0, None), ("sma_5", 5.0, None), ("price", 10.0, None), ("model_variant", None, "champion")}


def test_rsi_bands_lower_bounds_inclusive(spark):
    rows = [(T0 + dt.timedelta(seconds=i), "crypto_price", "a", "rsi", v, None) for i, v in enumerate([29.9, 30.0, 50.0, 70.0])]
    pts = spark.createDataFrame(rows, "point_time timestamp, measurement string, crypto_id string, field_name string, "
                                      "num_value double, text_value string")
    out = [(r.band3, r.band4) for r in M.rsi_bands(pts).orderBy("point_time").collect()]
    assert out == [(0, 0), (1, 1), (1, 2), (2, 3)]
