"""One sorted baseline, and the places of many other values in it.

A baseline is counted and summed up in value order once. Each further sample
then looks up its own values only, so hundreds of samples cost no more than
their own sizes. No step sorts all values in one task: they are cut into
ranges, and small tables of range totals carry the sums across.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.distributions import RANGE_VALUES, in_ranges, ranges_for

_PLACE = ["value", "below", "upto", "area", "next"]


def cumulative(counts: DataFrame, keys: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Running counts of a baseline with one row per ``keys`` and ``value``, which occurs ``n`` times.

    Adds how many values are ``below`` and ``upto`` each, the ``area`` under that count from the smallest
    value to this one, and the ``next`` value (NULL behind the last). One more row per key stands before all others.
    """
    keys = list(keys)
    cut = in_ranges(counts, keys, "value", ranges or ranges_for(counts, keys))
    order = Window.partitionBy(*keys).orderBy("_range")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys, "_range").agg(F.sum("n").alias("_n"), F.min("value").alias("_min")).select(
        *keys, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.lead("_min").over(order).alias("_next"))
    w = Window.partitionBy(*keys, "_range").orderBy("value")
    rows = cut.join(totals, [*keys, "_range"]).withColumn(
        "upto", F.col("_before") + F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumns({"below": F.col("upto") - F.col("n"), "next": F.coalesce(F.lead("value").over(w), "_next")})
    rows = rows.withColumn("_step", F.coalesce(F.col("upto") * (F.col("next") - F.col("value")), F.lit(0.0)))
    areas = rows.groupBy(*keys, "_range").agg(F.sum("_step").alias("_area")).select(
        *keys, "_range", F.coalesce(F.sum("_area").over(earlier), F.lit(0.0)).alias("_area"))
    inside = F.coalesce(F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rows = rows.join(areas, [*keys, "_range"]).withColumn("area", F.col("_area") + inside)
    zero = F.lit(0).cast("long")
    start = counts.groupBy(*keys).agg(F.min("value").alias("next")).select(
        *keys, F.lit(float("-inf")).alias("value"), zero.alias("below"), zero.alias("upto"), F.lit(0.0).alias("area"), "next")
    return rows.select(*keys, *_PLACE).unionByName(start)


def places(table: DataFrame, rows: DataFrame, keys: Sequence[str], column: str, at: str,
           ranges: int | None = None) -> DataFrame:
    """Add ``place`` to ``rows``: the last row of a `cumulative` table whose ``column`` isn't above the row's ``at``.

    ``at`` should be distinct within moderate groups: equal values are looked up in one task.
    """
    keys = list(keys)
    both = table.select(*keys, F.col(column).cast("double").alias("_at"), F.lit(0).alias("_side"),
                        F.struct(*_PLACE).alias("place")).unionByName(
        rows.select(*keys, F.col(at).cast("double").alias("_at"), F.lit(1).alias("_side"),
                    F.struct(*[c for c in rows.columns if c not in keys]).alias("_row")), allowMissingColumns=True)
    if ranges is None:
        most = both.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        ranges = most // RANGE_VALUES + 1
    cut = in_ranges(both, keys, "_at", ranges)
    last = F.last("place", ignorenulls=True)
    w = Window.partitionBy(*keys, "_range").orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    found = last.over(w)
    if ranges > 1:
        earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ends = cut.groupBy(*keys, "_range").agg(
            F.max_by("place", F.when(F.col("_side") == 0, F.struct("_at"))).alias("place")).select(
            *keys, "_range", last.over(earlier).alias("_before"))
        cut, found = cut.join(ends, [*keys, "_range"]), F.coalesce(found, "_before")
    return cut.withColumn("place", found).filter("_side = 1").select(*keys, "_row.*", "place")


def area_to(value: str, place: str) -> F.Column:
    """Area under the running count from the smallest baseline value to ``value``, whose place is known."""
    own = F.col(f"{place}.upto") * (F.col(value) - F.col(f"{place}.value"))
    return F.when(F.col(f"{place}.upto") > 0, F.col(f"{place}.area") + own).otherwise(0.0)


def count_below(value: str, place: str) -> F.Column:
    """How many baseline values are smaller than ``value``."""
    return F.when(F.col(f"{place}.value") == F.col(value), F.col(f"{place}.below")).otherwise(F.col(f"{place}.upto"))


def compared(table: DataFrame, samples: DataFrame, keys: Sequence[str], by: Sequence[str],
             ranges: int | None = None) -> DataFrame:
    """Distances of many samples from the baseline of their ``keys``, one row per ``by`` and ``keys``.

    ``samples`` has one row per ``by``, ``keys`` and ``value``, which occurs ``n`` times there. Returns
    what a comparison of both samples alone gives: ``ks_statistic``, ``wasserstein``, ``n_reference``,
    ``n_current`` and ``n_values``. The distances are exact: between two
    values of a sample its share is constant, and the baseline's areas up to both and up to
    the place where it passes that share give the area between the curves.
    """
    keys, by = list(keys), list(by)
    whole = table.groupBy(*keys).agg(F.max("upto").alias("_size"), F.max("value").alias("_top"), F.max("area").alias("_all"),
                                     (F.count("*") - 1).alias("_known"))
    group = Window.partitionBy(*by, *keys)
    order = group.orderBy("value")
    own = samples.withColumns({"_upto": F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                               "_total": F.sum("n").over(group)}).join(whole, keys)
    own = own.withColumn("_share", F.col("_upto") * F.col("_size") / F.col("_total"))
    own = places(table, own, keys, "value", "value", ranges).withColumnRenamed("place", "_own")
    own = places(table, own, keys, "upto", "_share", ranges).withColumnRenamed("place", "_pass")
    own = own.withColumns({"_a": area_to("value", "_own"), "_under": count_below("value", "_own"),
                           "_cross": F.col("_pass.next"), "_x": area_to("_pass.next", "_pass")})
    own = own.withColumns({"_next": F.lead("value").over(order), "_b": F.lead("_a").over(order),
                           "_end": F.lead("_under").over(order), "_first": F.lag("value").over(order).isNull()})
    share, here, width = F.col("_share"), F.col("_own.upto"), F.col("_next") - F.col("value")
    between = (F.when(F.col("_next").isNull(), F.greatest(
                   F.lit(0.0), F.col("_size") * (F.col("_top") - F.col("value")) - (F.col("_all") - F.col("_a"))))
               .when(here >= share, F.col("_b") - F.col("_a") - share * width)
               .when(F.col("_end") <= share, share * width - (F.col("_b") - F.col("_a")))
               .otherwise(share * (2 * F.col("_cross") - F.col("value") - F.col("_next"))
                          + F.col("_a") + F.col("_b") - 2 * F.col("_x")))
    before = F.when(F.col("_first"), F.col("_a")).otherwise(0.0)
    gap = F.greatest(F.abs(here - share), F.abs(F.col("_end") - share), F.when(F.col("_first"), F.col("_under")))
    is_new = (F.col("_own.value") != F.col("value")).cast("int")
    size = F.first("_size")
    return own.withColumns({"_between": before + between, "_gap": gap, "_new": is_new}).groupBy(*by, *keys).agg(
        (F.max("_gap") / size).alias("ks_statistic"), (F.greatest(F.lit(0.0), F.sum("_between")) / size).alias("wasserstein"),
        size.alias("n_reference"), F.first("_total").alias("n_current"),
        (F.first("_known") + F.sum("_new")).alias("n_values"))
