"""Dashboard and operational aggregates over ticks, points and the scoring log.

Each one is a grouped aggregate that Spark combines map-side before the
shuffle, so a busy asset or label never needs its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.points import PRICE_MEASUREMENT, distinct_points

# Upper bounds of the latency histogram, seconds, as the exporter labels them.
LATENCY_BOUNDS = ["0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "+Inf"]


def dataset_summary(candles: DataFrame) -> DataFrame:
    """Rows, first and last candle per asset, plus a total row with a NULL asset."""
    return (candles.rollup("crypto_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("candle_time").alias("first_time"),
                 F.max("candle_time").alias("last_time")))


def class_distribution(features: DataFrame) -> DataFrame:
    """Count and share of each non-null target, ascending."""
    counts = features.filter(F.col("target").isNotNull()).groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("target", "n", (F.col("n") / total).alias("share")).orderBy("target")


def hourly_bars(ticks: DataFrame) -> DataFrame:
    """OHLC bars per asset and UTC hour of ``fetch_time`` from distinct valid ticks."""
    order = F.struct("fetch_time", "msg_offset")
    vol_order = F.when(F.col("volume_24h").isNotNull(), order)
    return (ticks.groupBy("crypto_id", F.date_trunc("hour", "fetch_time").alias("bar_start"))
            .agg(F.min_by("price_usd", order).alias("open"), F.max("price_usd").alias("high"),
                 F.min("price_usd").alias("low"), F.max_by("price_usd", order).alias("close"),
                 F.count(F.lit(1)).alias("n_ticks"),
                 F.max_by("volume_24h", vol_order).alias("volume_24h_last")))


def message_counts(ticks: DataFrame) -> DataFrame:
    """Valid ticks per asset and hour of arrival, with the running total.

    The running total is a window over the hourly counts, which hold one row
    per asset and hour, not over the ticks.
    """
    hourly = (ticks.groupBy("crypto_id", F.date_trunc("hour", "broker_time").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_ticks")))
    w = Window.partitionBy("crypto_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cumulative_ticks", F.sum("n_ticks").over(w))


def prediction_counts(log: DataFrame) -> DataFrame:
    """Scored predictions per (label, asset) and per label, with shares of all of them."""
    scored = log.filter((F.col("outcome") == "scored") & F.col("prediction_label").isNotNull())
    per_asset = scored.groupBy("prediction_label", "crypto_id").agg(F.count(F.lit(1)).alias("n"))
    per_label = per_asset.groupBy("prediction_label").agg(F.sum("n").alias("n"))
    total = per_label.agg(F.sum("n")).scalar()
    rows = (per_asset.select(F.lit("asset").alias("level"), "prediction_label", "crypto_id", "n")
            .unionByName(per_label.select(F.lit("label").alias("level"), "prediction_label",
                                          F.lit(None).cast("string").alias("crypto_id"), "n")))
    return rows.select("level", "prediction_label", "crypto_id", "n", (F.col("n") / total).alias("share"))


def latency_histogram(log: DataFrame) -> DataFrame:
    """Cumulative latency buckets over every handled message, with sum and count."""
    aggs = [F.count_if(F.col("latency_s") <= float(b)).alias(f"b{i}") if b != "+Inf"
            else F.count(F.lit(1)).alias(f"b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    one = log.agg(*aggs, F.sum("latency_s").alias("latency_sum"), F.count(F.lit(1)).alias("latency_count"))
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("bucket_count"))
                        for i, b in enumerate(LATENCY_BOUNDS)])
    return (one.select(F.explode(buckets).alias("b"), "latency_sum", "latency_count")
            .select("b.le", "b.bucket_count", F.coalesce("latency_sum", F.lit(0.0)).alias("latency_sum"),
                    "latency_count"))


def latency_band(mean: Column) -> Column:
    """0 below 50 ms, 1 below 100 ms, 2 from 100 ms."""
    return F.when(mean < 0.05, F.lit(0)).when(mean < 0.1, F.lit(1)).when(mean >= 0.1, F.lit(2)).cast("int")


def trailing_latency(log: DataFrame, length: str = "5 minutes", every: str = "15 seconds", slots: bool = True) -> DataFrame:
    """Mean latency over ``[e − length, e)`` for sample times ``e`` on a grid of ``every``.

    Rows are first summed per grid slot, so that windows combine slots and not
    rows; a stream, which aggregates once, passes ``slots=False``.
    """
    log = log.select("processed_at", "latency_s", F.lit(1).alias("n"), F.when(F.col("latency_s").isNotNull(), 1).alias("k"))
    sums = [F.sum("n").alias("n"), F.sum("latency_s").alias("latency_s"), F.sum("k").alias("k")]
    if slots:
        slot = log.groupBy(F.window("processed_at", every).alias("s")).agg(*sums)
        log = slot.select(F.col("s.start").alias("processed_at"), "latency_s", "n", "k")
    win = F.window("processed_at", length, every)
    return (log.groupBy(win.alias("w")).agg(*sums).withColumn("mean_latency", F.col("latency_s") / F.col("k"))
            .select(F.col("w.end").alias("sample_time"), "n", "mean_latency"))


def ab_counts(log: DataFrame) -> DataFrame:
    """Scored predictions per variant, and per variant and label."""
    scored = log.filter((F.col("outcome") == "scored") & F.col("model_variant").isNotNull())
    per_label = scored.groupBy("model_variant", "prediction_label").agg(F.count(F.lit(1)).alias("n"))
    per_variant = per_label.groupBy("model_variant").agg(F.sum("n").alias("n"))
    return (per_variant.select(F.lit("variant").alias("level"), "model_variant",
                               F.lit(None).cast("string").alias("prediction_label"), "n")
            .unionByName(per_label.select(F.lit("variant_label").alias("level"), "model_variant",
                                          "prediction_label", "n")))


def ab_ratio(log: DataFrame) -> DataFrame:
    """Realised champion/challenger split and the total; shares 0 without traffic."""
    scored = log.filter(F.col("outcome") == "scored")
    c = scored.agg(F.count_if(F.col("model_variant") == "champion").alias("champion"),
                   F.count_if(F.col("model_variant") == "challenger").alias("challenger"))
    c = c.withColumn("total", F.col("champion") + F.col("challenger"))
    rows = F.array(*[F.struct(F.lit(v).alias("variant"), F.col(v).alias("n")) for v in ("champion", "challenger", "total")])
    out = c.select(F.explode(rows).alias("r"), "total").select("r.variant", "r.n", "total")
    return out.select("variant", "n", F.coalesce(F.try_divide(F.col("n"), F.col("total")), F.lit(0.0)).alias("share"))


DASHBOARD_FIELDS = ["price", "sma_5", "sma_15", "rsi"]


def window_means(points: DataFrame, every: str = "5 minutes", fields: list[str] = DASHBOARD_FIELDS) -> DataFrame:
    """Tumbling means of stored price fields per asset; windows stamped with their end."""
    rows = distinct_points(points.filter((F.col("measurement") == PRICE_MEASUREMENT)
                                         & F.col("field_name").isin(fields) & F.col("num_value").isNotNull()))
    return (rows.groupBy("crypto_id", "field_name", F.window("point_time", every).alias("w"))
            .agg(F.avg("num_value").alias("mean_value"), F.count(F.lit(1)).alias("n_values"))
            .select("crypto_id", "field_name", F.col("w.end").alias("window_end"), "mean_value", "n_values"))


def last_values(points: DataFrame, as_of, assets: list[str] | None = None) -> DataFrame:
    """Latest stored RSI and prediction per asset in the hour before ``as_of``."""
    t = F.lit(as_of).cast("timestamp")
    rows = points.filter((F.col("measurement") == PRICE_MEASUREMENT)
                         & (F.col("point_time") >= t - F.expr("INTERVAL 1 HOUR")) & (F.col("point_time") < t)
                         & F.col("field_name").isin("rsi", "prediction") & F.col("num_value").isNotNull())
    if assets is not None:
        rows = rows.filter(F.col("crypto_id").isin(assets))

    def latest(field: str):
        mine = F.col("field_name") == field
        return F.max_by(F.struct("point_time", "num_value"), F.when(mine, F.col("point_time"))).alias(field)

    agg = rows.groupBy("crypto_id").agg(latest("rsi"), latest("prediction"))
    return agg.select("crypto_id", F.col("rsi.point_time").alias("rsi_time"), F.col("rsi.num_value").alias("rsi"),
                      F.col("prediction.point_time").alias("prediction_time"),
                      F.col("prediction.num_value").alias("prediction"))


def rsi_bands(points: DataFrame) -> DataFrame:
    """Dashboard colour band of every stored RSI on the three- and four-step scales."""
    rows = distinct_points(points.filter((F.col("field_name") == "rsi") & F.col("num_value").isNotNull()))
    v = F.col("num_value")
    band3 = F.when(v < 30, 0).when(v < 70, 1).otherwise(2).cast("int")
    band4 = F.when(v < 30, 0).when(v < 50, 1).when(v < 70, 2).otherwise(3).cast("int")
    return rows.select("point_time", "measurement", "crypto_id", v.alias("rsi"), band3.alias("band3"),
                       band4.alias("band4"))


def direction_label_name(c: Column, fallback: str = "UNKNOWN") -> Column:
    """−1, 0, 1 as DOWN, NEUTRAL, UP; anything else (or NULL) as ``fallback``."""
    return (F.when(c == -1, F.lit("DOWN")).when(c == 0, F.lit("NEUTRAL")).when(c == 1, F.lit("UP"))
            .otherwise(F.lit(fallback)))


def direction_names(points: DataFrame) -> DataFrame:
    """Names of every stored class prediction, with both fallbacks."""
    rows = distinct_points(points.filter(F.col("field_name") == "prediction"))
    v = F.col("num_value")
    return rows.select("point_time", "measurement", "crypto_id", v.alias("prediction"),
                       direction_label_name(v).alias("label"), direction_label_name(v, "NEUTRAL").alias("label_ab"))
