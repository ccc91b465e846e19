"""The tick topic: decoding, validation and time fields.

Works the same on a batch read of the landed topic and on a stream of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import TICK

TICK_KEY = ["msg_partition", "msg_offset"]
TICK_ORDER = ["fetch_time", "msg_offset"]

_NUMERIC = ["price_usd", "market_cap", "volume_24h", "change_24h_percent"]


def finite(c: Column) -> Column:
    """NULL for NaN and the infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode ``msg_value`` with the fixed tick schema, one row per record.

    Undecodable values keep their row with every decoded column NULL. NaN and
    infinite numbers become NULL; strings are kept exactly as written.
    """
    parsed = F.from_json(F.col("msg_value"), TICK, {"mode": "PERMISSIVE"})
    tick = messages.withColumn("_t", parsed)
    cols = [
        F.col("msg_partition"), F.col("msg_offset"), F.col("msg_key"),
        F.col("_t.crypto_id").alias("crypto_id"), F.col("_t.symbol").alias("symbol"),
        *[finite(F.col(f"_t.{c}")).alias(c) for c in _NUMERIC],
        F.col("_t.last_updated").alias("last_updated"),
        F.try_to_timestamp(F.col("_t.fetch_timestamp")).alias("fetch_time"),
        F.col("broker_time"),
    ]
    return tick.select(*cols, F.col("msg_value"))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset); redelivered copies are identical."""
    return messages.dropDuplicates(TICK_KEY)


def is_valid() -> Column:
    """A tick may enter per-asset state: named asset, usable price."""
    return (F.col("crypto_id").isNotNull() & (F.col("crypto_id") != F.lit(""))
            & F.col("price_usd").isNotNull() & (F.col("price_usd") != F.lit(0.0)))


def outcome() -> Column:
    """``valid``, or why a decoded record isn't: ``undecodable`` JSON, ``no_asset`` or ``no_price``.

    Any JSON value can be decoded; NaN and infinities may stand in it as bare words.
    """
    value = F.col("msg_value")
    decodable = F.from_json(value, "map<string,string>").isNotNull() | F.try_parse_json(value).isNotNull()
    named = F.col("crypto_id").isNotNull() & (F.col("crypto_id") != "")
    return (F.when(is_valid(), F.lit("valid")).when(~decodable, F.lit("undecodable"))
            .when(~named, F.lit("no_asset")).otherwise(F.lit("no_price")))


def split_valid(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded ticks into valid ones and rejected ones with their raw value."""
    ok = is_valid()
    valid = decoded.filter(ok)
    rejected = decoded.filter(~F.coalesce(ok, F.lit(False))).select(
        "msg_partition", "msg_offset", "msg_key", "msg_value", "broker_time", outcome().alias("reason"))
    return valid, rejected


def valid_ticks(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """Decoded valid ticks, one per record when ``dedup`` is set."""
    msgs = distinct_records(messages) if dedup else messages
    return decode_ticks(msgs).filter(is_valid())


def normalize_times(decoded: DataFrame) -> DataFrame:
    """Epoch seconds and ISO text to timestamps, and back to canonical ISO text."""
    lu = F.col("last_updated")
    last_time = F.when(lu.isNotNull() & (lu != 0), F.timestamp_seconds(lu))
    fetch = F.col("fetch_time")
    text = F.concat(F.date_format(fetch, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    age = (F.unix_micros(fetch) - F.unix_micros(last_time)) / F.lit(1e6)
    return decoded.select("msg_partition", "msg_offset", last_time.alias("last_updated_time"),
                          fetch.alias("fetch_time"), F.when(fetch.isNotNull(), text).alias("fetch_text"),
                          age.cast("double").alias("age_seconds"))
