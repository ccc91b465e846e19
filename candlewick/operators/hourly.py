"""The hourly candle profile: 35 indicator columns and the direction target.

All indicators of an asset are computed over position blocks of its series, so
one shuffle serves every frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import indicators as ind
from candlewick.functions.series import BLOCK, DEFAULT_BLOCK_ROWS, POS, blocked, own_rows, trailing
from candlewick.schemas import HOURLY_FEATURES, MODEL_INPUTS

KEY = "crypto_id"
TIME = "candle_time"
TARGET_THRESHOLD = 0.005


def hourly_features(candles: DataFrame, threshold: float = TARGET_THRESHOLD,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the hourly profile and ``next_return``/``target`` to merged candles.

    ``candles`` has one row per (crypto_id, candle_time) with open, high, low,
    close and volume. Windows count rows; missing hours are not filled.
    """
    frame, w = blocked(candles, [KEY], [TIME], before=REACH, after=1, block_rows=block_rows,
                       bucket=F.date_trunc("month", F.col(TIME)))
    p = F.col("close")
    ret = ind.rel_change(p, w, 1)
    s1 = frame.withColumns({
        "price_change": ret,
        "price_change_1h": ret,
        "price_change_4h": ind.rel_change(p, w, 4),
        "price_change_24h": ind.rel_change(p, w, 24),
        "momentum_5": p - ind.prev(p, w, 5),
        "momentum_12": p - ind.prev(p, w, 12),
        "momentum_24": p - ind.prev(p, w, 24),
        "roc_5": ind.rel_change(p, w, 5) * 100.0,
        "roc_12": ind.rel_change(p, w, 12) * 100.0,
        "volume_change": ind.rel_change("volume", w, 1),
        "next_return": ind.next_return(p, w),
        "_d": ind.step(p, w),
        "_tr": ind.true_range("high", "low", p, w),
    })
    s2 = s1.withColumns({
        "sma_5": ind.window_mean(p, w, 5),
        "sma_15": ind.window_mean(p, w, 15),
        "sma_24": ind.window_mean(p, w, 24),
        "sma_50": ind.window_mean(p, w, 50),
        "rsi": ind.simple_rsi("_d", w, 14),
        "bb_middle": ind.window_mean(p, w, 20),
        "bb_std": ind.window_stddev(p, w, 20),
        "_flat20": ind.is_flat(p, w, 20),
        "volatility_5": ind.window_stddev("price_change", w, 5),
        "volatility_24": ind.window_stddev("price_change", w, 24),
        "volume_sma_5": ind.window_mean("volume", w, 5),
        "atr": F.when(F.count("_tr").over(trailing(w, 14)) >= 14, F.avg("_tr").over(trailing(w, 14))),
    })
    s3 = ind.with_ewm(s2, "close", {"ema_12": 12, "ema_26": 26}, [KEY, BLOCK], POS).withColumns({
        "macd": F.col("ema_12") - F.col("ema_26"),
        "bb_upper": F.col("bb_middle") + F.col("bb_std") * 2.0,
        "bb_lower": F.col("bb_middle") - F.col("bb_std") * 2.0,
        "sma_ratio_5_15": F.try_divide("sma_5", "sma_15"),
        "sma_ratio_5_24": F.try_divide("sma_5", "sma_24"),
        "price_to_sma_5": F.try_divide(p, F.col("sma_5")),
        "price_to_sma_50": F.try_divide(p, F.col("sma_50")),
        "volume_ratio": F.try_divide("volume", "volume_sma_5"),
        "target": ind.direction(F.col("next_return"), threshold),
    })
    s4 = ind.with_ewm(s3, "macd", {"macd_signal": 9}, [KEY, BLOCK], POS)
    s5 = s4.withColumns({
        "macd_histogram": F.col("macd") - F.col("macd_signal"),
        "bb_position": F.when(~F.col("_flat20"), F.try_divide(p - F.col("bb_lower"),
                                                              F.col("bb_upper") - F.col("bb_lower"))),
    })
    out = own_rows(s5).drop("_d", "_tr", "_flat20")
    base = [c for c in candles.columns]
    return out.select(*base, *HOURLY_FEATURES, "next_return", "target")


#: Candles before one that its indicators reach back to, the exponential means included.
REACH = ind.ewm_horizon(12, 26) + ind.ewm_horizon(9)


def latest_candles(candles: DataFrame, n: int) -> DataFrame:
    """The latest ``n`` candles of each asset with their ``rank``, 1 the latest.

    Candles are counted per month first. Only months that reach into the latest
    ``n`` are ranked, each by itself, so no task sorts an asset's whole history.
    """
    c = candles.withColumn("_month", F.date_trunc("month", TIME))
    later = Window.partitionBy(KEY).orderBy(F.col("_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    months = (c.groupBy(KEY, "_month").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col(KEY).alias("_asset"), F.col("_month").alias("_of"),
                      F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))
              .filter(F.col("_later") < n))
    in_month = Window.partitionBy(KEY, "_month").orderBy(F.col(TIME).desc())
    return (c.join(months, F.expr(f"{KEY} <=> _asset AND _month <=> _of"))
            .withColumn("rank", F.col("_later") + F.row_number().over(in_month)).filter(F.col("rank") <= n)
            .drop("_month", "_asset", "_of", "_later"))


def complete_rows(features: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Rows usable for training: every model input and the target present."""
    cond = F.col("target").isNotNull()
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def numbered_history(candles: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add each candle's ``position`` in its asset's history (1 the earliest) and ``hours_since_previous``."""
    frame, w = blocked(candles, [KEY], [TIME], before=1, block_rows=block_rows, bucket=F.date_trunc("month", F.col(TIME)))
    hours = (F.unix_micros(TIME) - F.unix_micros(F.lag(TIME).over(w))) / 3.6e9
    return own_rows(frame.withColumn("hours_since_previous", hours), keep_pos=True).withColumnRenamed(POS, "position")
