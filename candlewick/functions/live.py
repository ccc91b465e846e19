"""Live indicators over a tick's recent prices, as array expressions.

``prices`` is an array of an asset's latest prices, oldest first, ending with
the current one; its size is the number of ticks seen, capped by the buffer.
The same expressions serve the streaming buffer and batch windows, so the two
agree by construction.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import ship_package

BUFFER_SIZE = 100


def current(prices: Column) -> Column:
    return F.element_at(prices, -1)


def back(prices: Column, k: int) -> Column:
    """The price ``k`` ticks before the current one, NULL if not buffered."""
    return F.try_element_at(prices, F.lit(-(k + 1)))


def tail(prices: Column, k: int) -> Column:
    return F.slice(prices, -k, k)


def total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def mean(a: Column) -> Column:
    return total(a) / F.size(a)


def pop_std(a: Column) -> Column:
    mu = mean(a)
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mu) * (x - mu)) / F.size(a))


def steps(a: Column) -> Column:
    """Differences of consecutive elements."""
    n = F.size(a) - 1
    return F.zip_with(F.slice(a, 2, n), F.slice(a, 1, n), lambda x, y: x - y)


def returns(a: Column) -> Column:
    """Relative changes of consecutive elements."""
    n = F.size(a) - 1
    return F.zip_with(F.slice(a, 2, n), F.slice(a, 1, n), lambda x, y: F.try_divide(x, y) - 1.0)


def sma(prices: Column, k: int) -> Column:
    """Mean of the last ``k`` prices, NULL while fewer exist."""
    return F.when(F.size(prices) >= k, mean(tail(prices, k)))


def sma_50(prices: Column) -> Column:
    """Mean of the last 50 prices, falling back to the 24-price mean before that."""
    return F.when(F.size(prices) >= 50, mean(tail(prices, 50))).otherwise(sma(prices, 24))


def _nonzero(c: Column) -> Column:
    return c.isNotNull() & (c != 0.0)


def safe_ratio(a: Column, b: Column, *guards: Column) -> Column:
    """``a / b`` only when ``b`` and every guard are non-null and non-zero."""
    cond = _nonzero(b)
    for g in guards:
        cond = cond & _nonzero(g)
    return F.when(cond, a / b)


def rsi(prices: Column, k: int = 14) -> Column:
    """Simple RSI over the last ``k`` steps; 100 when no step is a loss."""
    d = steps(tail(prices, k + 1))
    gain = mean(F.transform(d, lambda x: F.greatest(x, F.lit(0.0))))
    loss = mean(F.transform(d, lambda x: F.greatest(-x, F.lit(0.0))))
    return F.when(F.size(prices) >= k + 1,
                  F.when(loss == 0.0, F.lit(100.0)).otherwise(gain * 100.0 / (gain + loss)))


def momentum(prices: Column, k: int) -> Column:
    return current(prices) - back(prices, k)


def momentum_24(prices: Column) -> Column:
    """``p − p₋₂₄``, taking the 12-tick momentum before the 24th tick and NULL at it."""
    n = F.size(prices)
    return (F.when(n < 24, momentum(prices, 12)).when(n == 24, F.lit(None).cast("double"))
            .otherwise(momentum(prices, 24)))


def volatility(prices: Column, k: int) -> Column:
    """Population deviation of the last ``k`` returns."""
    return F.when(F.size(prices) >= k + 1, pop_std(returns(tail(prices, k + 1))))


def price_change(prices: Column, k: int) -> Column:
    b = back(prices, k)
    return F.try_divide(current(prices) - b, b)


def roc(prices: Column, lag: int) -> Column:
    """Rate of change in percent against the price ``lag`` ticks back."""
    return (F.try_divide(current(prices), back(prices, lag)) - 1.0) * 100.0


def kernel_weights(k: int) -> list[float]:
    """Weights ``exp(−j/(k − 1))`` for lag ``j``, listed oldest first."""
    return [math.exp(-(k - 1 - i) / (k - 1)) for i in range(k)]


def kernel_mean(prices: Column, k: int) -> Column:
    """Finite-kernel weighted mean of the last ``k`` prices; the price itself before that."""
    weights = kernel_weights(k)
    wsum = sum(weights)
    w = F.array(*[F.lit(x) for x in weights])
    weighted = total(F.zip_with(tail(prices, k), w, lambda x, y: x * y)) / wsum
    return F.when(F.size(prices) >= k, weighted).otherwise(current(prices))


def macd(prices: Column) -> Column:
    """Kernel-mean MACD, 0 before the 26th tick."""
    return F.when(F.size(prices) >= 26, kernel_mean(prices, 12) - kernel_mean(prices, 26)).otherwise(F.lit(0.0))


def bb_position(prices: Column, k: int = 20) -> Column:
    """Position of the price in ±2σ population bands; 0.5 when short or flat."""
    t = tail(prices, k)
    mu = mean(t)
    sd = pop_std(t)
    lower = mu - sd * 2.0
    pos = F.try_divide(current(prices) - lower, sd * 4.0)
    flat = F.array_max(t) == F.array_min(t)
    return F.when((F.size(prices) >= k) & ~flat, pos).otherwise(F.lit(0.5))


def atr(prices: Column, k: int = 13) -> Column:
    """Mean absolute price step over the last ``k`` steps; 0 before that."""
    d = steps(tail(prices, k + 1))
    return F.when(F.size(prices) >= k + 1, mean(F.transform(d, F.abs))).otherwise(F.lit(0.0))


LIVE_FEATURES = ["current_price", "sma_5", "sma_15", "sma_24", "sma_50", "sma_ratio_5_15", "sma_ratio_5_24",
                 "price_to_sma_5", "price_to_sma_50", "rsi", "momentum_5", "momentum_12", "momentum_24",
                 "volatility_5", "volatility_24", "price_change_1h", "price_change_4h", "price_change_24h",
                 "roc_5", "roc_12", "macd", "macd_signal", "macd_histogram", "bb_position", "atr", "volume_ratio"]


#: Latest prices that a tick's live features reach back to, itself included.
REACH = 50


def features_of(ends: np.ndarray, n: np.ndarray, prices: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Every live feature of many ticks at once: its values, and where it has one.

    A tick's latest ``n`` prices lie next to each other in ``prices`` and end before its place in ``ends``.
    Sums run from the oldest price to the newest, as in the array expressions above, so both give the same doubles.
    """
    ago = [prices[np.maximum(ends - 1 - j, 0)] for j in range(REACH)] if len(prices) else [np.zeros(len(n))] * REACH
    now, zero = ago[0], np.zeros(len(n))

    def mean_of(newest_first: list[np.ndarray]) -> np.ndarray:
        return sum(reversed(newest_first), zero) / len(newest_first)

    def deviation(newest_first: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        mu = mean_of(newest_first)
        return mu, np.sqrt(mean_of([(x - mu) * (x - mu) for x in newest_first]))

    def kernel(k: int) -> np.ndarray:
        weights = kernel_weights(k)
        return sum((x * w for x, w in zip(ago[k - 1::-1], weights)), zero) / sum(weights)

    def ratio(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
        return a[0] / b[0], a[1] & b[1] & (b[0] != 0)

    out = {"current_price": (now, n >= 1)}
    for k in (5, 15, 24):
        out[f"sma_{k}"] = mean_of(ago[:k]), n >= k
    out["sma_50"] = np.where(n >= 50, mean_of(ago[:50]), out["sma_24"][0]), n >= 24
    sma_5 = out["sma_5"][0], out["sma_5"][1] & (out["sma_5"][0] != 0)
    out |= {"sma_ratio_5_15": ratio(sma_5, out["sma_15"]), "sma_ratio_5_24": ratio(sma_5, out["sma_24"]),
            "price_to_sma_5": ratio(out["current_price"], sma_5), "price_to_sma_50": ratio(out["current_price"], out["sma_50"])}

    step = [x - y for x, y in zip(ago[:14], ago[1:])]
    gain, loss = (sum((np.maximum(sign * x, 0.0) for x in reversed(step)), zero) for sign in (1, -1))
    out["rsi"] = np.where(loss == 0, 100.0, gain * 100.0 / (gain + loss)), n >= 15
    out["atr"] = np.where(n >= 14, mean_of([np.abs(x) for x in step[:13]]), 0.0), n >= 1
    for k in (5, 12):
        out[f"momentum_{k}"] = now - ago[k], n > k
    out["momentum_24"] = np.where(n < 24, now - ago[12], now - ago[24]), (n > 12) & (n != 24)

    change = [x / y - 1.0 for x, y in zip(ago[:24], ago[1:])]
    for k in (5, 24):
        out[f"volatility_{k}"] = deviation(change[:k])[1], (n > k) & np.all([y != 0 for y in ago[1:k + 1]], axis=0)
    for name, k in (("1h", 1), ("4h", 4), ("24h", 24)):
        out[f"price_change_{name}"] = (now - ago[k]) / ago[k], (n > k) & (ago[k] != 0)
    for name, k in (("roc_5", 4), ("roc_12", 11)):
        out[name] = (now / ago[k] - 1.0) * 100.0, (n > k) & (ago[k] != 0)

    macd = np.where(n >= 26, kernel(12) - kernel(26), 0.0)
    out |= {"macd": (macd, n >= 0), "macd_signal": (macd * 0.8, n >= 0), "macd_histogram": (macd - macd * 0.8, n >= 0)}
    mu, sd = deviation(ago[:20])
    banded = (n >= 20) & ~np.all([(x == now) | (np.isnan(x) & np.isnan(now)) for x in ago[1:20]], axis=0)
    out["bb_position"] = np.where(banded, (now - (mu - sd * 2.0)) / (sd * 4.0), 0.5), ~banded | (sd != 0)
    out["volume_ratio"] = zero + 1.0, n >= 0
    return out


def _features(prices: pa.Array) -> pa.Array:
    ends = prices.offsets.to_numpy()
    with np.errstate(all="ignore"):
        found = features_of(ends[1:], np.diff(ends), prices.values.to_numpy(zero_copy_only=False))
    return pa.StructArray.from_arrays([pa.array(found[c][0], mask=~found[c][1], from_pandas=False) for c in LIVE_FEATURES], LIVE_FEATURES)


def add_live_features(df: DataFrame, prices: str = "prices") -> DataFrame:
    """Add every live model input and average, computed from the price-array column.

    They are computed for many ticks at once: array expressions, evaluated tick by
    tick, take some 20 times as long for all of them.
    """
    ship_package(df.sparkSession)
    latest = F.slice(prices, F.greatest(F.size(prices) - (REACH - 1), F.lit(1)), REACH)
    found = F.arrow_udf(_features, ", ".join(f"{c} double" for c in LIVE_FEATURES))(latest)
    return df.withColumn("_live", found).select(*df.columns, "_live.*")
