"""Explicit schemas of the landed payloads and of the typed tables."""

from pyspark.sql import types as T

# One tick message as the quote producer encodes it.
TICK = T.StructType([
    T.StructField("crypto_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("change_24h_percent", T.DoubleType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("fetch_timestamp", T.StringType()),
])

# The tick topic as landed: one row per delivered record.
TICK_MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

# A price-API snapshot payload: asset -> metric -> number.
QUOTE_PAYLOAD = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))

# Hourly-candle API response body; only the fields we read.
OHLCV_CANDLE = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volumefrom", T.DoubleType()),
    T.StructField("volumeto", T.DoubleType()),
])
OHLCV_BODY = T.StructType([
    T.StructField("Response", T.StringType()),
    T.StructField("Message", T.StringType()),
    T.StructField("Data", T.StructType([
        T.StructField("Data", T.ArrayType(OHLCV_CANDLE)),
    ])),
])

# Sparse OHLC response body: positional [epoch ms, open, high, low, close].
OHLC_BODY = T.ArrayType(T.ArrayType(T.DoubleType()))

# The scorer's per-message log.
SCORING_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("crypto_id", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("model_variant", T.StringType()),
    T.StructField("prediction_label", T.StringType()),
])

# Feature names of the hourly profile, in table order (35 derived columns).
HOURLY_FEATURES = [
    "price_change", "price_change_1h", "price_change_4h", "price_change_24h",
    "sma_5", "sma_15", "sma_24", "sma_50", "ema_12", "ema_26",
    "macd", "macd_signal", "macd_histogram",
    "sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "price_to_sma_50",
    "rsi", "bb_middle", "bb_std", "bb_upper", "bb_lower", "bb_position",
    "volatility_5", "volatility_24", "volume_sma_5", "volume_ratio", "volume_change",
    "momentum_5", "momentum_12", "momentum_24", "roc_5", "roc_12", "atr",
]

# The 21 model inputs, in the order the model sees them.
MODEL_INPUTS = [
    "price_change_1h", "price_change_4h", "price_change_24h",
    "macd", "macd_signal", "macd_histogram",
    "sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "price_to_sma_50",
    "rsi", "bb_position", "volatility_5", "volatility_24", "volume_ratio",
    "momentum_5", "momentum_12", "momentum_24", "roc_5", "roc_12", "atr",
]

# The 17 columns of the short-history (sparse) profile, in table order.
SPARSE_FEATURES = [
    "price_change", "price_change_1h", "price_change_4h", "price_change_24h",
    "sma_5", "sma_15", "sma_24", "sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5",
    "rsi", "volatility_5", "volatility_24", "volume_ratio", "momentum_5", "momentum_12",
    "target",
]

# The 12 model inputs of the sparse profile.
SPARSE_MODEL_INPUTS = [
    "price_change_1h", "price_change_4h", "price_change_24h",
    "sma_ratio_5_15", "sma_ratio_5_24", "price_to_sma_5", "rsi",
    "volatility_5", "volatility_24", "volume_ratio", "momentum_5", "momentum_12",
]

# Features the drift monitor compares between training and live data.
MONITORED_FEATURES = ["price", "rsi", "sma_5", "volatility_5", "momentum_5"]

# Numeric and text fields of a stored point.
POINT_NUM_FIELDS = [
    "price", "market_cap", "volume_24h", "change_24h", "sma_5", "sma_15", "rsi",
    "volatility_5", "momentum_5", "prediction", "prediction_confidence",
]
POINT_TEXT_FIELDS = ["prediction_label", "model_variant"]
