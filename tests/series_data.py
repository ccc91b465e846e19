"""Small made-up price series for the indicator tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

T0 = dt.datetime(2026, 1, 1)

CANDLE_SCHEMA = T.StructType([
    T.StructField("crypto_id", T.StringType()), T.StructField("candle_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

TICK_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("crypto_id", T.StringType()), T.StructField("fetch_time", T.TimestampType()),
    T.StructField("broker_time", T.TimestampType()), T.StructField("price_usd", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()), T.StructField("volume_24h", T.DoubleType()),
    T.StructField("change_24h_percent", T.DoubleType()),
])


def candles(spark, series: dict[str, list[float]], step=dt.timedelta(hours=1), volume=10.0):
    rows = []
    for asset, prices in series.items():
        for i, p in enumerate(prices):
            rows.append((asset, T0 + i * step, p, p + 1.0, p - 1.0, p, volume))
    return spark.createDataFrame(rows, CANDLE_SCHEMA)


def ticks(spark, series: dict[str, list[float]], step=dt.timedelta(seconds=30)):
    rows = []
    for k, (asset, prices) in enumerate(series.items()):
        for i, p in enumerate(prices):
            t = T0 + i * step
            rows.append((k, i, asset, t, t, p, 1.0, 2.0, 0.5))
    return spark.createDataFrame(rows, TICK_SCHEMA)


def by_position(df, order="candle_time"):
    return [r.asDict() for r in df.orderBy(order).collect()]
