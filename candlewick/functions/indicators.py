"""Technical indicators as window expressions over an ordered series.

Every function takes the series column and a window ordered by position
within the key (see :mod:`candlewick.functions.series`) and returns a Column.
Divisions go through ``try_divide`` so a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.series import trailing


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prev(c, w, k: int = 1) -> Column:
    """The value ``k`` rows earlier."""
    return F.lag(col(c), k).over(w)


def rel_change(c, w, k: int) -> Column:
    """``x / x₋ₖ − 1``."""
    return F.try_divide(col(c), prev(c, w, k)) - F.lit(1.0)


def window_mean(c, w, k: int, min_count: int | None = None) -> Column:
    """Mean of the last ``k`` values; NULL unless ``min_count`` (default ``k``) are non-null."""
    frame = trailing(w, k)
    need = k if min_count is None else min_count
    return F.when(F.count(col(c)).over(frame) >= need, F.avg(col(c)).over(frame))


def window_stddev(c, w, k: int, min_count: int | None = None, population: bool = False) -> Column:
    """Sample (or population) deviation of the last ``k`` values, with a minimum count."""
    frame = trailing(w, k)
    need = k if min_count is None else min_count
    agg = F.stddev_pop if population else F.stddev_samp
    return F.when(F.count(col(c)).over(frame) >= need, agg(col(c)).over(frame))


def ewm_horizon(*spans: float) -> int:
    """Number of newer values behind which a value is too light to change a double (below 2^-60)."""
    return max(math.ceil(60 * math.log(2) / math.log((s + 1.0) / (s - 1.0))) for s in spans)


def with_ewm(df: DataFrame, column: str, spans: dict[str, float], partition: Sequence[str], order: str) -> DataFrame:
    """Add adjusted exponentially weighted means ``Σ βʲ·x₋ⱼ / Σ βʲ`` with ``β = 1 − 2/(span + 1)``.

    ``spans`` names the new columns. Means run over the rows of each
    ``partition`` in ``order``; NULLs are passed over and repeat the mean so far.

    Each row costs the same, however long its history: values are cut into
    chunks of :func:`ewm_horizon` values, a running sum with growing weights
    covers the row's own chunk, and the sum at the end of the previous one is
    carried over. What lies before that can't change a double any more.
    """
    chunk = ewm_horizon(*spans.values())
    rows = Window.partitionBy(*partition).orderBy(order)
    earlier = rows.rowsBetween(Window.unboundedPreceding, -1)
    inner = Window.partitionBy(*partition, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    x, seen = F.col(column).cast("double"), F.col("_seen")
    beta = {name: 1.0 - 2.0 / (span + 1.0) for name, span in spans.items()}

    df = df.withColumn("_before", F.count(x).over(earlier))
    df = df.withColumn("_chunk", F.floor(F.col("_before") / chunk))
    df = df.withColumns({"_seen": F.count(x).over(inner)} | {
        f"_{name}": F.sum(x * F.pow(F.lit(1.0 / b), F.col("_before") % chunk)).over(inner) for name, b in beta.items()})
    df = df.withColumns({f"_{name}": F.coalesce(F.col(f"_{name}") * F.pow(F.lit(b), seen - 1), F.lit(0.0))
                         for name, b in beta.items()})
    ends = x.isNotNull() & (seen == chunk)
    df = df.withColumns({f"_{name}_carry": F.last(F.when(ends, F.col(f"_{name}")), ignorenulls=True).over(earlier)
                         for name in beta})
    count = F.col("_chunk") * chunk + seen
    df = df.withColumns({
        name: F.when(count > 0, (F.col(f"_{name}") + F.coalesce(F.col(f"_{name}_carry"), F.lit(0.0))
                                 * F.pow(F.lit(b), seen)) * (1.0 - b) / (1.0 - F.pow(F.lit(b), count)))
        for name, b in beta.items()})
    return df.drop("_before", "_chunk", "_seen", *(f"_{n}" for n in beta), *(f"_{n}_carry" for n in beta))


def step(c, w) -> Column:
    """``x − x₋₁``, with 0 on a series' first row."""
    return F.coalesce(col(c) - prev(c, w), F.lit(0.0))


def simple_rsi(delta, w, k: int, min_count: int | None = None) -> Column:
    """``100·G/(G + L)`` from simple means of gains and losses over ``k`` rows.

    ``delta`` holds the price steps (see :func:`step`). NULL with fewer than
    ``min_count`` rows (default ``k``) or a flat window.
    """
    d = col(delta)
    frame = trailing(w, k)
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(frame)
    need = k if min_count is None else min_count
    return F.when(F.count(F.lit(1)).over(frame) >= need, F.try_divide(gain * 100.0, gain + loss))


def is_flat(c, w, k: int) -> Column:
    """True when the last ``k`` values are all equal."""
    frame = trailing(w, k)
    return F.max(col(c)).over(frame) == F.min(col(c)).over(frame)


def true_range(high, low, close, w) -> Column:
    """Largest of high − low, |high − close₋₁|, |low − close₋₁|, skipping NULL terms."""
    pc = prev(close, w)
    return F.greatest(col(high) - col(low), F.abs(col(high) - pc), F.abs(col(low) - pc))


def direction(ret: Column, threshold: float) -> Column:
    """−1 when ``ret ≤ −t``, 0 when ``−t < ret ≤ t``, 1 above ``t``; NULL for NULL."""
    return (F.when(ret <= -threshold, F.lit(-1)).when(ret <= threshold, F.lit(0))
            .when(ret > threshold, F.lit(1)).cast("int"))


def next_return(c, w) -> Column:
    """``x₊₁ / x − 1`` with the next row's value."""
    return F.try_divide(F.lead(col(c), 1).over(w), col(c)) - F.lit(1.0)
