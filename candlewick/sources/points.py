"""The time-series store: long-form points, their scan, pivot and sink."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.schemas import POINT_NUM_FIELDS, POINT_TEXT_FIELDS

POINT_KEY = ["point_time", "measurement", "crypto_id", "field_name"]
PRICE_MEASUREMENT = "crypto_price"
INDICATOR_MEASUREMENT = "crypto_indicators"


def distinct_points(points: DataFrame) -> DataFrame:
    """Stored rows once; repeated exports are identical rows."""
    return points.dropDuplicates(POINT_KEY)


def scan_points(points: DataFrame, start=None, stop=None, measurements: Iterable[str] | None = None,
                fields: Iterable[str] | None = None, assets: Iterable[str] | None = None) -> DataFrame:
    """Points with ``start <= point_time < stop`` whose measurement, field and asset are in the sets.

    The time range is applied first so Parquet row groups (and ``point_date``
    partitions of a table written by the sink) outside it are never read.
    """
    df = points
    if "point_date" in df.columns:
        if start is not None:
            df = df.filter(F.col("point_date") >= F.to_date(F.lit(start)))
        if stop is not None:
            df = df.filter(F.col("point_date") <= F.to_date(F.lit(stop)))
    if start is not None:
        df = df.filter(F.col("point_time") >= F.lit(start))
    if stop is not None:
        df = df.filter(F.col("point_time") < F.lit(stop))
    for column, values in (("measurement", measurements), ("field_name", fields), ("crypto_id", assets)):
        if values is not None:
            df = df.filter(F.col(column).isin(list(values)))
    return distinct_points(df.select("point_time", "measurement", "crypto_id", "field_name",
                                     "num_value", "text_value"))


def pivot_points(points: DataFrame) -> DataFrame:
    """One wide row per (point_time, crypto_id); a crypto_price row beats an indicator row.

    Each field is a ``max_by`` over a priority that is NULL for other fields,
    so repeated rows need no separate de-duplication and the aggregate
    combines map-side.
    """
    prio = F.when(F.col("measurement") == PRICE_MEASUREMENT, F.lit(2)).otherwise(F.lit(1))

    def pick(field: str, value: str):
        return F.max_by(F.col(value), F.when(F.col("field_name") == field, prio)).alias(field)

    aggs = ([pick(f, "num_value") for f in POINT_NUM_FIELDS]
            + [pick(f, "text_value") for f in POINT_TEXT_FIELDS])
    wanted = POINT_NUM_FIELDS + POINT_TEXT_FIELDS
    return (points.filter(F.col("field_name").isin(wanted))
            .groupBy("point_time", "crypto_id").agg(*aggs))


def unpivot_points(wide: DataFrame) -> DataFrame:
    """Inverse of :func:`pivot_points` without the measurement: one row per non-null field."""
    num = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f).cast("double").alias("num_value"),
                             F.lit(None).cast("string").alias("text_value")) for f in POINT_NUM_FIELDS])
    txt = F.array(*[F.struct(F.lit(f).alias("field_name"), F.lit(None).cast("double").alias("num_value"),
                             F.col(f).cast("string").alias("text_value")) for f in POINT_TEXT_FIELDS])
    rows = wide.select("point_time", "crypto_id", F.explode(F.concat(num, txt)).alias("r"))
    return (rows.select("point_time", "crypto_id", "r.*")
            .filter(F.col("num_value").isNotNull() | F.col("text_value").isNotNull()))


# Fields written for every tick, with NULL stored as 0.
MARKET_FIELDS = {"price": "price", "market_cap": "market_cap", "volume_24h": "volume_24h",
                 "change_24h": "change_24h"}
# Indicator fields written only when present.
INDICATOR_FIELDS = ["sma_5", "sma_15", "rsi", "volatility_5", "momentum_5"]
# Model fields written only for scored ticks.
MODEL_NUM_FIELDS = ["prediction", "prediction_confidence"]
MODEL_TEXT_FIELDS = ["prediction_label", "model_variant"]


def point_rows(scored: DataFrame, with_model: bool = True) -> DataFrame:
    """Long-form stored point rows of live ticks, at event time.

    ``scored`` holds one row per valid tick with ``fetch_time``, the market
    fields, the indicators and optionally the model outputs, and ``batch``, the
    micro-batch that wrote it, which its points keep.
    """
    num = [F.struct(F.lit(f).alias("field_name"), F.coalesce(F.col(c), F.lit(0.0)).alias("value"),
                    F.lit(None).cast("string").alias("text"))
           for f, c in MARKET_FIELDS.items()]
    num += [F.struct(F.lit(f).alias("field_name"), F.col(f).cast("double").alias("value"),
                     F.lit(None).cast("string").alias("text")) for f in INDICATOR_FIELDS]
    if with_model:
        num += [F.struct(F.lit(f).alias("field_name"), F.col(f).cast("double").alias("value"),
                         F.lit(None).cast("string").alias("text")) for f in MODEL_NUM_FIELDS]
        num += [F.struct(F.lit(f).alias("field_name"), F.lit(None).cast("double").alias("value"),
                         F.col(f).cast("string").alias("text")) for f in MODEL_TEXT_FIELDS]
    rows = scored.select(F.col("fetch_time").alias("point_time"), "crypto_id", "msg_offset", "msg_partition", "batch",
                         F.explode(F.array(*num)).alias("r"))
    return (rows.select("point_time", "crypto_id", "msg_offset", "msg_partition", "batch", "r.field_name",
                        "r.value", "r.text")
            .filter(F.col("value").isNotNull() | F.col("text").isNotNull()))
