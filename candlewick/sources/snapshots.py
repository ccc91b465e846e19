"""Quote snapshots: landed price-API payloads to ticks and tick messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import QUOTE_PAYLOAD
from candlewick.sources.ticks import finite

# Payload metric -> tick column.
METRICS = {
    "usd": "price_usd",
    "usd_market_cap": "market_cap",
    "usd_24h_vol": "volume_24h",
    "usd_24h_change": "change_24h_percent",
}


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One typed tick per (snapshot, asset) from successful, parseable payloads.

    A metric absent from the asset's object is 0; an explicit null or NaN
    stays NULL. An asset whose value is no object gives nothing. Repeated snapshot rows count once.
    """
    ok = snapshots.filter(F.col("http_status") == 200).dropDuplicates(["snapshot_id"])
    payload = F.from_json(F.col("payload"), QUOTE_PAYLOAD)
    rows = ok.select("snapshot_id", "fetched_at", F.explode(payload).alias("crypto_id", "m")).filter("m IS NOT NULL")

    def metric(name: str):
        return F.when(F.map_contains_key("m", name), finite(F.col("m")[name])).otherwise(F.lit(0.0))

    lu = F.when(F.map_contains_key("m", "last_updated_at"), finite(F.col("m")["last_updated_at"])).otherwise(F.lit(0.0))
    return rows.select(
        "snapshot_id", "crypto_id",
        F.upper(F.substring("crypto_id", 1, 3)).alias("symbol"),
        *[metric(k).alias(v) for k, v in METRICS.items()],
        lu.cast("long").alias("last_updated"),
        F.col("fetched_at").alias("fetch_time"),
    )


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks as keyed UTF-8 JSON messages; NULL metrics are written as JSON null."""
    iso = F.concat(F.date_format("fetch_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    value = F.to_json(F.struct(
        "crypto_id", "symbol", "price_usd", "market_cap", "volume_24h", "change_24h_percent",
        "last_updated", iso.alias("fetch_timestamp")), {"ignoreNullFields": "false"})
    return ticks.select("snapshot_id", F.col("crypto_id").alias("msg_key"), value.alias("msg_value"))


def write_ticks(ticks: DataFrame, path: str) -> None:
    """Replace the tick table at ``path``, partitioned by fetch date."""
    (ticks.withColumn("fetch_date", F.to_date("fetch_time"))
     .write.mode("overwrite").partitionBy("fetch_date").parquet(path))


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Write keyed messages to a topic-like sink.

    ``fmt='kafka'`` with the usual ``kafka.bootstrap.servers`` and ``topic``
    options writes to a broker; the default writes a folder of ``key``/``value``
    records that the stream reader can replay.
    """
    out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "snapshot_id")
    if fmt == "kafka":
        out.select("key", "value").write.format("kafka").options(**(options or {})).save()
    else:
        out.write.mode("append").format(fmt).options(**(options or {})).save(path)
