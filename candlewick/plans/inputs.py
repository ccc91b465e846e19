"""Shared inputs of the jobs, derived from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources import candles as C
from candlewick.sources import ticks as TK
from candlewick.sources.tables import read_table


def merged_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed hourly candles, one row per asset and hour (latest fetch)."""
    return C.merge_candles(read_table(spark, data_dir, "hourly_candles"))


def decoded_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tick record decoded with the tick schema."""
    return TK.decode_ticks(TK.distinct_records(read_table(spark, data_dir, "tick_messages")))


def valid_ticks(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded valid ticks. With ``distinct=False`` copies remain for operators that drop them."""
    msgs = read_table(spark, data_dir, "tick_messages")
    if distinct:
        msgs = TK.distinct_records(msgs)
    return TK.decode_ticks(msgs).filter(TK.is_valid())


def hourly_candles_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles parsed from hourly responses and tagged with registry slugs."""
    parsed = C.parse_ohlcv(read_table(spark, data_dir, "ohlcv_responses"))
    return C.tag_assets(parsed, read_table(spark, data_dir, "coin_registry"))


def sparse_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_ohlc(read_table(spark, data_dir, "ohlc_responses"))
