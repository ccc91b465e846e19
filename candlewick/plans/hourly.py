"""Jobs over the hourly candle history: indicators, labels and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import hourly as H
from candlewick.operators import monitoring as M
from candlewick.operators.correlation import correlations
from candlewick.plans import inputs
from candlewick.schemas import HOURLY_FEATURES, MODEL_INPUTS
from candlewick.session import run_folder
from candlewick.sources.sinks import write_features, write_ordered

KEYS = ["crypto_id", "candle_time"]


def _features(spark: SparkSession, data_dir: str, threshold: float = H.TARGET_THRESHOLD) -> DataFrame:
    return H.hourly_features(inputs.merged_candles(spark, data_dir), threshold=threshold)


def _columns(spark, data_dir, cols):
    return _features(spark, data_dir).select(*KEYS, *cols)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative close changes over 1, 4 and 24 candles."""
    return _columns(spark, data_dir, ["price_change", "price_change_1h", "price_change_4h", "price_change_24h"])


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of the close over 5, 15, 24 and 50 candles."""
    return _columns(spark, data_dir, ["sma_5", "sma_15", "sma_24", "sma_50"])


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponential averages of the close, spans 12 and 26."""
    return _columns(spark, data_dir, ["ema_12", "ema_26"])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram."""
    return _columns(spark, data_dir, ["macd", "macd_signal", "macd_histogram"])


def sma_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short to long average ratios and close to average ratios."""
    return _columns(spark, data_dir, ["sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "price_to_sma_50"])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-candle RSI from simple means."""
    return _columns(spark, data_dir, ["rsi"])


def bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-candle Bollinger bands and the close's position in them."""
    return _columns(spark, data_dir, ["bb_middle", "bb_std", "bb_upper", "bb_lower", "bb_position"])


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of one-step returns over 5 and 24 candles."""
    return _columns(spark, data_dir, ["volatility_5", "volatility_24"])


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume mean, ratio to it and one-step change."""
    return _columns(spark, data_dir, ["volume_sma_5", "volume_ratio", "volume_change"])


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute momentum over 5, 12 and 24 candles."""
    return _columns(spark, data_dir, ["momentum_5", "momentum_12", "momentum_24"])


def roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of change in percent over 5 and 12 candles."""
    return _columns(spark, data_dir, ["roc_5", "roc_12"])


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-candle average true range."""
    return _columns(spark, data_dir, ["atr"])


def direction_label(spark: SparkSession, data_dir: str, threshold: float = H.TARGET_THRESHOLD) -> DataFrame:
    """Next-candle return and its three-class label."""
    return _features(spark, data_dir, threshold).select(*KEYS, "next_return", "target")


def features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full hourly profile with the target, one row per merged candle."""
    return _features(spark, data_dir).select(*KEYS, "symbol", "open", "high", "low", "close", "price", "volume",
                                             "quote_volume", *HOURLY_FEATURES, "target")


def recent_n(spark: SparkSession, data_dir: str, n: int = 2000) -> DataFrame:
    """The latest ``n`` candles of each asset, rank 1 the latest."""
    candles = inputs.merged_candles(spark, data_dir).select(*KEYS, "close")
    return H.latest_candles(candles, n).select(*KEYS, F.col("rank").cast("int"), "close")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each direction class of the training target."""
    return M.class_distribution(_features(spark, data_dir).select("target"))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles with all 21 model inputs and the target, inputs as an ordered array."""
    rows = H.complete_rows(_features(spark, data_dir))
    return rows.select(*KEYS, F.array(*[F.col(c) for c in MODEL_INPUTS]).alias("features"),
                       F.col("target").cast("int"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and first and last hour per asset and in total."""
    return M.dataset_summary(inputs.merged_candles(spark, data_dir))


def feature_sink(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the hourly feature table partitioned by asset; report rows written per asset."""
    path = out or run_folder(spark, "hourly_features")
    table = write_features(_features(spark, data_dir).drop("next_return"), path)
    trainable = F.col("target").isNotNull()
    for c in MODEL_INPUTS:
        trainable = trainable & F.col(c).isNotNull()
    return table.groupBy("crypto_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_if(trainable).alias("n_trainable"))


def hourly_feature_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse hourly responses, tag assets, compute the profile and target, write the combined table."""
    candles = inputs.hourly_candles_tagged(spark, data_dir)
    feats = H.hourly_features(candles).drop("next_return")
    path = out or run_folder(spark, "hourly_feature_build")
    return write_features(feats, path)


def training_scan(spark: SparkSession, data_dir: str, hourly_path: str | None = None,
                  sparse_path: str | None = None, fmt: str = "csv") -> DataFrame:
    """Training rows from a written feature table: the hourly one with its 21 inputs, else the sparse
    one with its 12, else an error.

    Without paths, the hourly table is first written from the landed candles (CSV, partitioned by asset),
    then read back with an explicit schema.
    """
    from candlewick.schemas import SPARSE_FEATURES, SPARSE_MODEL_INPUTS
    from candlewick.sources.sinks import feature_schema, read_features

    keys = {"crypto_id": "string", "candle_time": "timestamp"}
    if hourly_path is None and sparse_path is None:
        hourly_path = run_folder(spark, "training_scan")
        feats = _features(spark, data_dir).select(*KEYS, *HOURLY_FEATURES, "target")
        write_features(feats, hourly_path, fmt=fmt)
    for path, names, inputs_ in ((hourly_path, HOURLY_FEATURES + ["target"], MODEL_INPUTS),
                                 (sparse_path, SPARSE_FEATURES, SPARSE_MODEL_INPUTS)):
        if path is None:
            continue
        try:
            table = read_features(spark, path, feature_schema(list(keys) + names, keys), fmt)
            table.limit(1).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                continue
            raise
        rows = H.complete_rows(table, inputs_)
        return rows.select(*KEYS, F.array(*[F.col(c) for c in inputs_]).alias("features"),
                           F.col("target").cast("int"))
    raise FileNotFoundError("neither an hourly nor a sparse feature table was found")


def time_order(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The hourly history written in ascending time per asset, with each candle's place and distance from the last."""
    candles = inputs.merged_candles(spark, data_dir).select(*KEYS, "open", "high", "low", "close", "volume")
    history = H.numbered_history(candles)
    path = out or run_folder(spark, "hourly_history")
    return write_ordered(history, path, *KEYS).select(*KEYS, "position", "close", "hours_since_previous")


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly returns between every two assets, over the hours that both have."""
    found = correlations(pct_change(spark, data_dir), *KEYS, "price_change_1h")
    return found.select(F.col("a").alias("asset_a"), F.col("b").alias("asset_b"), F.col("n").alias("n_hours"), "correlation")
