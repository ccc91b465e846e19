"""Which series move together: correlations of all pairs from blocks of a time-by-series matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import ship_package

#: Series side by side in a block. A task holds two blocks of one month (2 x 744 hours x 512 numbers, 6 MB)
#: and ten sums and bounds of each pair (21 MB).
BLOCK_SERIES = 512


def _packed(rows: pa.Table) -> pa.Table:
    """One row for a month of a block: its series' names, then each value's series, time and value as bytes."""
    series = rows["series"].combine_chunks().dictionary_encode()
    at, value = rows["at"].to_numpy(), rows["value"].to_numpy()
    order = np.argsort(at, kind="stable")
    return pa.table({"block": rows["block"][:1], "month": rows["month"][:1], "names": pa.array([series.dictionary.to_pylist()]),
                     "series": [series.indices.to_numpy().astype(np.int32)[order].tobytes()],
                     "at": [at[order].tobytes()], "value": [value[order].tobytes()]})


def _lows(x: np.ndarray, has_y: np.ndarray) -> np.ndarray:
    """Each left series' smallest value over the times at which each right one has a value."""
    patterns, of = np.unique(np.packbits(has_y, axis=0), axis=1, return_inverse=True)
    low = np.empty((patterns.shape[1], x.shape[1]))
    for i, times in enumerate(np.unpackbits(patterns, axis=0, count=len(x)).T.astype(bool)):
        low[i] = x[times].min(axis=0, initial=np.inf)
    return low[of.ravel()].T


def _moments(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums (n, x, y, xx, yy, xy) and least values (x, -x, y, -y) over the common times of every pair; NaN is no value."""
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    x0, y0, mx, my = np.nan_to_num(x), np.nan_to_num(y), has_x.astype(float), has_y.astype(float)
    sums = [mx.T @ my, x0.T @ my, mx.T @ y0, (x0 * x0).T @ my, mx.T @ (y0 * y0), x0.T @ y0]
    lows = [_lows(np.where(has_x, s * x, np.inf), has_y) for s in (1, -1)]
    lows += [_lows(np.where(has_y, s * y, np.inf), has_x).T for s in (1, -1)]
    return np.stack(sums), np.stack(lows)


def _matrix(month: dict, times: np.ndarray, places: dict[str, int], width: int) -> np.ndarray:
    """A block's values by time and place of the series, NaN where there is none."""
    out = np.full((len(times), width), np.nan)
    place = np.array([places[n] for n in month["names"]])
    out[np.searchsorted(times, np.frombuffer(month["at"], np.int64)), place[np.frombuffer(month["series"], np.int32)]] = \
        np.frombuffer(month["value"])
    return out


def _correlated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Correlations of every pair with one series in each of two blocks (or both in one), summed month by month."""
    places, waiting = ({}, {}), {}
    sums, lows = np.zeros((6, 0, 0)), np.zeros((4, 0, 0))
    same = False
    for month in (r for b in batches for r in b.to_pylist()):
        same = month["left"] == month["right"]
        other = month if same else waiting.pop(month["month"], None)
        if other is None:
            waiting[month["month"]] = month
            continue
        sides = (month, other) if month["block"] == month["left"] else (other, month)
        for own, side in zip(places, sides):
            for name in side["names"]:
                own.setdefault(name, len(own))
        more = [(0, 0), *((0, len(own) - n) for own, n in zip(places, sums.shape[1:]))]
        sums, lows = np.pad(sums, more), np.pad(lows, more, constant_values=np.inf)
        times = np.unique(np.concatenate([np.frombuffer(side["at"], np.int64) for side in sides]))
        found = _moments(*(_matrix(side, times, own, len(own)) for own, side in zip(places, sides)))
        sums += found[0]
        np.minimum(lows, found[1], out=lows)

    names = sorted({*places[0], *places[1]})  # by code points
    rank = {name: i for i, name in enumerate(names)}
    left, right = (np.array([rank[n] for n in own], np.int64) for own in places)
    i, j = np.nonzero((sums[0] >= 2) & ((left[:, None] < right) if same else True))
    n, x, y, xx, yy, xy = sums[:, i, j]
    x_low, x_high, y_low, y_high = lows[:, i, j] * np.array([1, -1, 1, -1])[:, None]
    spread_x, spread_y = xx - x * x / n, yy - y * y / n
    # Smallest and largest values tell exactly whether a series changes over the common times.
    changes = (x_low < x_high) & (y_low < y_high) & (spread_x > 0) & (spread_y > 0)
    r = np.clip((xy - x * y / n) / np.sqrt(np.where(changes, spread_x, 1)) / np.sqrt(np.where(changes, spread_y, 1)), -1, 1)
    names = pa.array(names, pa.string())
    yield pa.RecordBatch.from_arrays(
        [names.take(pa.array(np.minimum(left[i], right[j]))), names.take(pa.array(np.maximum(left[i], right[j]))),
         pa.array(n.astype(np.int64)), pa.array(r, mask=~changes)], ["a", "b", "n", "correlation"])


def correlations(rows: DataFrame, series: str, at: str, value: str) -> DataFrame:
    """Pearson correlation of every two series over the times at which both have a value.

    ``rows`` has one row per ``series`` and ``at``. One row per pair with at least two common times:
    ``a`` before ``b`` by code points, ``n`` and ``correlation``, which is NULL where
    either series has a single value there. NULL values count as missing.

    Each block of series is packed by month and goes to one task per pair of blocks, where matrix
    products replace a join of rows with rows. That task finishes its pairs, so they are not shuffled.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(F.col(series).alias("series"), F.col(at).alias("time"), F.col(value).alias("value")).dropna()
    # Values around zero keep the sums of squares exact; a shift doesn't change a correlation.
    means = rows.groupBy("series").agg(F.avg("value").alias("mean"))
    blocks = max(1, math.ceil(means.count() / BLOCK_SERIES))
    months = (rows.join(means, "series")
              .select("series", F.trunc("time", "month").alias("month"), F.unix_micros("time").alias("at"),
                      (F.col("value") - F.col("mean")).alias("value"),
                      F.pmod(F.xxhash64("series"), F.lit(blocks)).cast("int").alias("block"))
              .groupBy("block", "month").applyInArrow(
                  _packed, "block int, month date, names array<string>, series binary, at binary, value binary"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = (months.withColumn("other", other)
              .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other"))
    # In order of months, so that a task keeps no more of them than one.
    ordered = paired.repartition("left", "right").sortWithinPartitions("left", "right", "month")
    return ordered.groupBy("left", "right").applyInArrow(_correlated, "a string, b string, n long, correlation double")
