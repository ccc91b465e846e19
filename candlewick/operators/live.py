"""The live tick profile in batch form.

Each valid tick gets its asset's trailing price array from a row-frame
window; the live indicators are array expressions over it (shared with the
streaming buffer). Ticks are ordered per asset by (fetch_time, msg_offset),
so late and retried ticks take their place by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import live as lv
from candlewick.functions.series import DEFAULT_BLOCK_ROWS, blocked, own_rows, trailing
from candlewick.functions.indicators import direction, next_return
from candlewick.sources.ticks import TICK_KEY

KEY = "crypto_id"
ORDER = ["fetch_time", "msg_offset", "msg_partition"]
TICK_COLUMNS = ["msg_partition", "msg_offset", "crypto_id", "fetch_time", "broker_time", "price_usd",
                "market_cap", "volume_24h", "change_24h_percent"]


def minute() -> Column:
    """Ticks are numbered minute by minute, so that a busy asset's day is many small groups."""
    return F.date_trunc("minute", "fetch_time")


def price_buffer(valid: DataFrame, size: int = lv.BUFFER_SIZE, block_rows: int = DEFAULT_BLOCK_ROWS,
                 lookahead: bool = False) -> DataFrame:
    """Each valid tick with its asset's last ``size`` prices (oldest first) and their count.

    ``valid`` may still hold redelivered copies of a record; they are dropped
    here while numbering, which saves a separate shuffle. With ``lookahead``
    the next tick's price is added as ``next_price``.
    """
    frame, w = blocked(valid.select(*TICK_COLUMNS), [KEY], ORDER, before=size - 1,
                       after=1 if lookahead else 0, block_rows=block_rows, bucket=minute(), dedup=TICK_KEY)
    cols = {"prices": F.collect_list("price_usd").over(trailing(w, size))}
    if lookahead:
        cols["next_price"] = F.lead("price_usd", 1).over(w)
    out = own_rows(frame.withColumns(cols))
    return out.withColumn("data_points", F.size("prices").cast("int"))


def with_live_features(buffered: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add live indicator columns computed from ``prices`` (all of them, or ``names``)."""
    out = lv.add_live_features(buffered)
    if names is None:
        return out
    return out.drop(*[c for c in lv.LIVE_FEATURES if c not in names])


def live_features(valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All live model inputs per valid tick, with market fields and ``data_points``."""
    return with_live_features(price_buffer(valid, block_rows=block_rows)).drop("prices")


def tick_direction(valid: DataFrame, threshold: float = 0.005,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Realised next-tick return and direction class per valid tick."""
    frame, w = blocked(valid.select(*TICK_COLUMNS), [KEY], ORDER, before=0, after=1,
                       block_rows=block_rows, bucket=minute(), dedup=TICK_KEY)
    out = own_rows(frame.withColumn("next_return", next_return("price_usd", w)))
    return out.withColumn("target", direction(F.col("next_return"), threshold))


def labelled_features(valid: DataFrame, threshold: float = 0.005, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All live model inputs per valid tick with the direction of the next tick, from one pass over the series."""
    rows = price_buffer(valid, block_rows=block_rows, lookahead=True)
    target = direction(F.try_divide("next_price", "price_usd") - 1.0, threshold)
    return with_live_features(rows).withColumn("target", target).drop("prices", "next_price")


def last_ticks(valid: DataFrame, k: int) -> DataFrame:
    """Per asset, the prices of its last ``k`` distinct valid ticks, oldest first.

    A rank filter lets Spark keep only the top rows of every partition before
    the shuffle, so even the busiest asset sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(KEY).orderBy(*[F.col(c).desc() for c in ORDER])
    top = valid.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= k)
    picked = top.groupBy(KEY).agg(F.array_sort(F.array_distinct(F.collect_list(
        F.struct(*[F.col(c) for c in ORDER], F.col("price_usd"))))).alias("_ticks"))
    return picked.select(KEY, F.transform("_ticks", lambda t: t["price_usd"]).alias("prices"),
                         F.element_at("_ticks", -1)["fetch_time"].alias("last_fetch_time"))


def rsi_band(rsi: Column) -> Column:
    """oversold below 30, neutral from 30 to below 70, overbought from 70."""
    return (F.when(rsi < 30, F.lit("oversold")).when(rsi < 70, F.lit("neutral"))
            .when(rsi >= 70, F.lit("overbought")))
