"""Candle payloads and the hourly candle table.

Landed provider responses become typed candles; overlapping responses and
repeated fetches reduce to one row per asset (or symbol) and hour with a
partial aggregate, so no step needs all of an asset's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.schemas import OHLC_BODY, OHLCV_BODY

CANDLE_VALUES = ["open", "high", "low", "close"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` (compared left to right)."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def parse_ohlcv(responses: DataFrame) -> DataFrame:
    """Hourly-candle responses to one candle per (symbol, candle_time).

    Skips bodies that are not JSON, error responses and empty candle lists.
    Overlaps resolve to the latest request, then the largest response id.
    """
    body = F.from_json(F.col("body"), OHLCV_BODY)
    parsed = responses.select("response_id", "symbol", "requested_at", body.alias("b"))
    ok = (parsed.filter(F.col("b").isNotNull() & ~F.col("b.Response").eqNullSafe("Error")
                        & (F.size(F.col("b.Data.Data")) > 0)))
    rows = ok.select("response_id", "symbol", "requested_at", F.explode("b.Data.Data").alias("c"))
    candles = rows.select(
        "symbol",
        F.timestamp_seconds(F.col("c.time")).alias("candle_time"),
        *[F.col(f"c.{v}").alias(v) for v in CANDLE_VALUES],
        F.col("c.close").alias("price"),
        F.col("c.volumefrom").alias("volume"),
        F.col("c.volumeto").alias("quote_volume"),
        "response_id", "requested_at",
    )
    out = latest_per_key(candles, ["symbol", "candle_time"], ["requested_at", "response_id"])
    return out.drop("requested_at")


def parse_ohlc(responses: DataFrame) -> DataFrame:
    """Sparse OHLC responses (positional arrays, no volume) to one candle per (crypto_id, candle_time)."""
    body = F.from_json(F.col("body"), OHLC_BODY)
    rows = (responses.select("response_id", "crypto_id", "requested_at", F.explode(body).alias("a"))
            .filter((F.size("a") >= 5) & F.forall(F.slice("a", 1, 5), lambda x: x.isNotNull())))
    candles = rows.select(
        "crypto_id",
        F.timestamp_millis(F.col("a")[0].cast("long")).alias("candle_time"),
        *[F.col("a")[i + 1].alias(v) for i, v in enumerate(CANDLE_VALUES)],
        F.col("a")[4].alias("price"),
        F.lit(0.0).alias("volume"),
        F.lit(0.0).alias("market_cap"),
        "response_id", "requested_at",
    )
    out = latest_per_key(candles, ["crypto_id", "candle_time"], ["requested_at", "response_id"])
    return out.drop("requested_at")


MERGED_COLUMNS = ["crypto_id", "candle_time", "symbol", "open", "high", "low", "close", "price",
                  "volume", "quote_volume", "fetched_at"]


def merge_candles(candles: DataFrame) -> DataFrame:
    """One row per (crypto_id, candle_time): the latest fetch; exact repeats collapse."""
    latest = latest_per_key(candles.select("crypto_id", "candle_time", "symbol", *CANDLE_VALUES,
                                           "volume", "quote_volume", "fetched_at"),
                            ["crypto_id", "candle_time"], ["fetched_at"])
    return latest.withColumn("price", F.col("close")).select(*MERGED_COLUMNS)


def upsert_candles(spark: SparkSession, landed: DataFrame, table: str) -> DataFrame:
    """Merge landed candles into the candle table at ``table``; re-running changes nothing.

    The table is partitioned by asset and only the partitions of assets in
    ``landed`` are rewritten. The merge is checkpointed before the overwrite
    so the table is never read and replaced in one plan. Rows are dealt by
    ranges of asset and time: an asset has one file, a busy one a few, however
    many tasks write.
    """
    incoming = merge_candles(landed)
    try:
        current = spark.read.schema(incoming.schema).parquet(table)  # asset ids stay text
        touched = incoming.select("crypto_id").distinct()
        current = current.join(touched, "crypto_id", "left_semi").select(*MERGED_COLUMNS)
        merged = merge_candles(current.unionByName(incoming))
    except Exception as err:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        merged = incoming
    merged = merged.checkpoint(eager=True)
    (merged.repartitionByRange("crypto_id", "candle_time").sortWithinPartitions("crypto_id", "candle_time")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crypto_id").parquet(table))
    return spark.read.schema(merged.schema).parquet(table).select(*MERGED_COLUMNS)


def tag_assets(candles: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the asset slug to candles by exact symbol match; unmatched candles drop.

    The registry is projected to two columns first; the join strategy is left
    to the optimizer, which broadcasts it only when its measured size allows.
    """
    assets = registry.select("crypto_id", "symbol")
    return candles.join(assets, "symbol", "inner").select(
        "crypto_id", "symbol", "candle_time", *CANDLE_VALUES, "price", "volume", "quote_volume")


def union_candles(hourly: DataFrame, sparse: DataFrame) -> DataFrame:
    """Bag union of hourly and sparse candles aligned by name, tagged by source."""
    h = hourly.withColumn("source", F.lit("hourly"))
    s = sparse.withColumn("source", F.lit("sparse"))
    both = h.unionByName(s, allowMissingColumns=True)
    return both.select("source", "crypto_id", "candle_time", *CANDLE_VALUES, "price", "volume",
                       "quote_volume", "market_cap")
