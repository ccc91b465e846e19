"""Hand-derived and golden values of the three indicator profiles."""

import math

import pytest

from candlewick.functions.series import blocked, own_rows
from candlewick.operators import hourly as H
from candlewick.operators import live as L
from series_data import by_position, candles, ticks


def approx(x, digits=6):
    return None if x is None else round(x, digits)


def test_ramp_values(spark):
    ramp = [float(n) for n in range(1, 61)]
    h = by_position(H.hourly_features(candles(spark, {"a": ramp})))[-1]
    lv = by_position(L.with_live_features(L.price_buffer(ticks(spark, {"a": ramp}))), "msg_offset")[-1]
    for r in (h, lv):
        assert r["sma_5"] == pytest.approx(58.0) and r["momentum_5"] == 5.0 and r["rsi"] == 100.0
    assert lv["atr"] == pytest.approx(1.0)
    assert approx(h["roc_5"]) == 9.090909 and approx(lv["roc_5"]) == 7.142857
    assert approx(h["bb_position"]) == 0.901448 and approx(lv["bb_position"]) == 0.911877


def test_live_warm_up(spark):
    ramp = [float(n) for n in range(1, 61)]
    rows = by_position(L.with_live_features(L.price_buffer(ticks(spark, {"a": ramp}))), "msg_offset")
    at = {n: rows[n - 1] for n in (23, 24, 25, 26, 49, 50)}
    assert at[23]["momentum_24"] == 12.0 and at[24]["momentum_24"] is None and at[25]["momentum_24"] == 24.0
    assert all(rows[n - 1]["macd"] == 0.0 for n in range(1, 26)) and at[26]["macd"] != 0.0
    assert all(rows[n - 1]["sma_50"] == rows[n - 1]["sma_24"] for n in range(1, 50))
    assert at[50]["sma_50"] == pytest.approx(25.5)
    inputs = ["price_change_24h", "volatility_24", "momentum_24", "rsi", "macd", "bb_position", "atr"]
    complete = [r["data_points"] for r in rows if all(r[c] is not None for c in inputs)]
    assert complete[0] == 25


def test_falling_series_rsi_is_zero(spark):
    fall = [float(100 - n) for n in range(30)]
    h = by_position(H.hourly_features(candles(spark, {"a": fall})))[-1]
    lv = by_position(L.with_live_features(L.price_buffer(ticks(spark, {"a": fall}))), "msg_offset")[-1]
    assert h["rsi"] == 0.0 and lv["rsi"] == 0.0


def test_buffer_caps_at_100(spark):
    rows = by_position(L.price_buffer(ticks(spark, {"a": [float(i) for i in range(1, 121)]})), "msg_offset")
    assert [r["data_points"] for r in rows][98:102] == [99, 100, 100, 100]
    assert rows[-1]["prices"][-1] == 120.0 and rows[-1]["prices"][0] == 21.0


def test_exponential_means(spark):
    from candlewick.functions.indicators import with_ewm

    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 3.0), ("b", 1, None), ("b", 2, 4.0), ("b", 3, None)],
                               "k string, i int, close double")
    rows = with_ewm(df, "close", {"e": 3}, ["k"], "i").orderBy("k", "i").collect()
    assert [approx(r["e"]) for r in rows[:3]] == [1.0, 1.666667, 2.428571]
    assert [r["e"] for r in rows[3:]] == [None, 4.0, 4.0]


def test_exponential_means_equal_the_plain_recursion(spark):
    import random

    from candlewick.functions.indicators import with_ewm

    rnd = random.Random(11)
    closes = [None if i % 97 == 5 or 535 < i < 550 else 100 + rnd.gauss(0, 5) for i in range(2000)]
    rows = [(i, c) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "i int, close double").selectExpr("'a' AS k", "*")
    got = with_ewm(df, "close", {"fast": 12, "slow": 26}, ["k"], "i").orderBy("i").collect()
    for name, span in (("fast", 12), ("slow", 26)):
        beta, total, weight = 1 - 2 / (span + 1), 0.0, 0.0
        for row in got:
            if row["close"] is not None:
                total, weight = total * beta + row["close"], weight * beta + 1
            assert math.isclose(row[name], total / weight, rel_tol=1e-13)


def test_direction_thresholds(spark):
    df = candles(spark, {"a": [1000.0, 995.0], "b": [1000.0, 1005.0], "c": [1000.0, 1005.1]})
    out = {(r["crypto_id"], r["close"]): r["target"] for r in H.hourly_features(df).collect()}
    assert out[("a", 1000.0)] == -1 and out[("b", 1000.0)] == 0 and out[("c", 1000.0)] == 1
    assert out[("a", 995.0)] is None


def test_blocks_do_not_change_results(spark):
    import random

    rnd = random.Random(7)
    series = {a: [100 + rnd.gauss(0, 1) for _ in range(n)] for a, n in (("a", 2000), ("b", 57), ("c", 3))}
    c = candles(spark, series)
    cols = ["crypto_id", "candle_time", "rsi", "macd_signal", "atr", "bb_position", "target", "volatility_24"]
    whole = {(r[0], r[1]): r for r in H.hourly_features(c).select(*cols).collect()}
    cut = {(r[0], r[1]): r for r in H.hourly_features(c, block_rows=750).select(*cols).collect()}
    assert whole.keys() == cut.keys()
    for k in whole:
        for a, b in zip(whole[k], cut[k]):
            assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
    t = ticks(spark, series)
    one = {(r.msg_partition, r.msg_offset): r.prices for r in L.price_buffer(t).collect()}
    many = {(r.msg_partition, r.msg_offset): r.prices for r in L.price_buffer(t, block_rows=100).collect()}
    assert one == many


def test_blocked_frame_keeps_each_row_once(spark):
    df = candles(spark, {"a": [float(i) for i in range(25)]})
    frame, w = blocked(df, ["crypto_id"], ["candle_time"], before=3, after=1, block_rows=4)
    assert own_rows(frame).count() == 25
    assert frame.count() == 25 + 3 * 6 + 6


def test_live_features_of_many_ticks_equal_their_array_expressions(spark):
    """Prices are made up; some are flat, zero or not a number."""
    import random

    from pyspark.sql import functions as F

    from candlewick.functions import live as lv

    draw, p = random.Random(4), F.col("prices")
    series = [[draw.choice([1.0, 2.5, -3.0, 7.25] + [0.0, float("nan")] * (i % 5 == 0)) for _ in range(1 + i % 70)] for i in range(350)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(series + [[5.0] * 60])], "i int, prices array<double>")
    single = {"sma_5": lv.sma(p, 5), "sma_50": lv.sma_50(p), "rsi": lv.rsi(p), "momentum_12": lv.momentum(p, 12),
              "momentum_24": lv.momentum_24(p), "volatility_5": lv.volatility(p, 5), "volatility_24": lv.volatility(p, 24),
              "price_change_4h": lv.price_change(p, 4), "roc_12": lv.roc(p, 11), "macd": lv.macd(p), "bb_position": lv.bb_position(p),
              "atr": lv.atr(p), "sma_ratio_5_15": lv.safe_ratio(lv.sma(p, 5), lv.sma(p, 15), lv.sma(p, 5))}
    found = lv.add_live_features(df)
    assert "ArrowEvalPython" in found._jdf.queryExecution().toString()  # for many ticks at once
    both = found.select(*(F.struct(F.col(c).alias("a"), e.alias("b")).alias(c) for c, e in single.items()))
    for row in both.collect():
        for c in single:
            a, b = row[c]
            assert (a is None) == (b is None) and (a is None or str(a) == str(b) or a == pytest.approx(b, rel=1e-12)), c
