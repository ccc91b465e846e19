"""Jobs over the tick topic in batch: the live indicator profile and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions import live as lv
from candlewick.operators import live as L
from candlewick.plans import inputs

KEYS = ["msg_partition", "msg_offset", "crypto_id"]

# Model inputs and averages of the live profile, in output order.
LIVE_COLUMNS = ["current_price", "sma_5", "sma_15", "sma_24", "sma_50", "data_points",
                "price_change_1h", "price_change_4h", "price_change_24h", "macd", "macd_signal", "macd_histogram",
                "sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "price_to_sma_50", "rsi", "bb_position",
                "volatility_5", "volatility_24", "volume_ratio", "momentum_5", "momentum_12", "momentum_24",
                "roc_5", "roc_12", "atr"]


def _buffered(spark: SparkSession, data_dir: str, size: int = lv.BUFFER_SIZE) -> DataFrame:
    # Copies of a record are dropped while numbering, not by a separate shuffle.
    return L.price_buffer(inputs.valid_ticks(spark, data_dir, distinct=False), size=size)


def _live(spark, data_dir, names, size=lv.BUFFER_SIZE):
    return L.with_live_features(_buffered(spark, data_dir, size), names).select(*KEYS, *names)


def price_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tick with its asset's last 100 prices and their count."""
    return _buffered(spark, data_dir).select(*KEYS, "prices", "data_points")


def live_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["sma_5", "sma_15", "sma_24", "sma_50"], size=50)


def live_sma_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "price_to_sma_50"], size=50)


def live_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["rsi"], size=15)


def live_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["momentum_5", "momentum_12", "momentum_24"], size=25)


def live_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["volatility_5", "volatility_24"], size=25)


def live_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["price_change_1h", "price_change_4h", "price_change_24h"], size=25)


def live_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["roc_5", "roc_12"], size=12)


def live_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    buf = _buffered(spark, data_dir, size=26)
    return buf.select(*KEYS, lv.kernel_mean(F.col("prices"), 12).alias("ema_12"),
                      lv.kernel_mean(F.col("prices"), 26).alias("ema_26"))


def live_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["macd", "macd_signal", "macd_histogram"], size=26)


def live_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["bb_position"], size=20)


def live_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _live(spark, data_dir, ["atr"], size=14)


def features_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live model input per valid tick, with the market fields."""
    feats = L.with_live_features(_buffered(spark, data_dir))
    return feats.select(*KEYS, "fetch_time", F.col("price_usd").alias("price"), "market_cap", "volume_24h",
                        "change_24h_percent", *LIVE_COLUMNS)


def tick_direction_label(spark: SparkSession, data_dir: str, threshold: float = 0.005) -> DataFrame:
    """Realised next-tick direction per valid tick."""
    out = L.tick_direction(inputs.valid_ticks(spark, data_dir, distinct=False), threshold)
    return out.select(*KEYS, "next_return", "target")


def rsi_gauge_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: last price, 5- and 15-tick means, live RSI and its band."""
    last = L.last_ticks(inputs.valid_ticks(spark, data_dir, distinct=False), 15)
    p = F.col("prices")
    board = last.select("crypto_id", "last_fetch_time", lv.current(p).alias("price"),
                        lv.sma(p, 5).alias("sma_5"), lv.sma(p, 15).alias("sma_15"), lv.rsi(p).alias("rsi"))
    return board.withColumn("rsi_band", L.rsi_band(F.col("rsi")))


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: last price, last live RSI and buffer fill."""
    valid = inputs.valid_ticks(spark, data_dir)
    last = L.last_ticks(valid, 15)
    counts = valid.groupBy("crypto_id").agg(F.count(F.lit(1)).alias("_n"))
    p = F.col("prices")
    return (last.join(counts, "crypto_id")
            .select("crypto_id", lv.current(p).alias("price"), lv.rsi(p).alias("rsi"),
                    F.least(F.col("_n"), F.lit(lv.BUFFER_SIZE)).cast("int").alias("buffer_size")))
