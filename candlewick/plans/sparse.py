"""Jobs over sparse (positional OHLC) candles: the short-history profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import sparse as SP
from candlewick.plans import inputs
from candlewick.schemas import SPARSE_FEATURES
from candlewick.session import run_folder
from candlewick.sources.sinks import write_features

KEYS = ["crypto_id", "candle_time"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.sparse_features(inputs.sparse_candles(spark, data_dir))


def features_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 sparse-profile columns with warm-up defaults and the ±1 % target."""
    return _features(spark, data_dir).select(*KEYS, "open", "high", "low", "close", "price", "volume",
                                             "market_cap", *SPARSE_FEATURES)


def sparse_sma_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-history changes, averages with minimum counts, and their ratios."""
    return _features(spark, data_dir).select(
        *KEYS, "price_change", "price_change_1h", "price_change_4h", "price_change_24h", "sma_5", "sma_15",
        "sma_24", "sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5")


def sparse_rsi_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-history RSI, volatility and momentum with their warm-up defaults, and the target."""
    return _features(spark, data_dir).select(*KEYS, "rsi", "volatility_5", "momentum_5", "momentum_12",
                                             "volume_ratio", "target")


def sparse_feature_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse sparse responses, compute the profile and write the sparse feature table."""
    path = out or run_folder(spark, "sparse_feature_build")
    return write_features(features_sparse(spark, data_dir), path)
