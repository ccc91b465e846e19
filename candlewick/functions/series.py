"""Ordered per-key series that stay parallel when one key is huge.

Windows that count rows (``lag``, trailing means) need every row of a key in
order. Partitioning a window by the key alone puts a whole asset in one task,
and one asset may hold a large share of all rows. Instead every key is cut
into blocks of ``block_rows`` consecutive positions, and each block also gets
copies of the ``before`` rows preceding it and the ``after`` rows following
it. Windows partitioned by (key, block) and ordered by position then see the
same neighbours as a window over the whole key, for frames reaching at most
``before`` rows back and ``after`` rows ahead; only each block's own rows are
kept afterwards.

Positions are found without a per-key task as well: rows are numbered inside
(key, coarse bucket) groups, and a small table of bucket sizes supplies each
bucket's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
BLOCK = "_block"
ROLE = "_role"
_BUCKET = "_bucket"

OWN, LENT_FORWARD, LENT_BACK = 0, 1, 2

DEFAULT_BLOCK_ROWS = 200_000


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                bucket: Column | None = None, dedup: Sequence[str] | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row within its key.

    ``bucket`` must be monotone in ``order`` within a key (the day of the first
    order column by default). With ``dedup``, rows equal on those columns and
    adjacent in ``order`` count once; ``order`` must then make copies adjacent.
    """
    keys, order = list(keys), list(order)
    if bucket is None:
        bucket = F.date_trunc("day", F.col(order[0]))
    df = df.withColumn(_BUCKET, bucket)
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    if dedup:
        same = None
        for c in dedup:
            eq = F.lag(c).over(in_bucket).eqNullSafe(F.col(c))
            same = eq if same is None else same & eq
        df = df.withColumn("_copy", F.coalesce(same, F.lit(False))).filter(~F.col("_copy")).drop("_copy")
    df = df.withColumn("_rn", F.row_number().over(in_bucket))
    sizes = df.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    join_cols = keys + [_BUCKET]
    offsets = offsets.withColumnsRenamed({c: f"_o_{c}" for c in join_cols})
    joined = df.join(offsets, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in join_cols])
    return (joined.withColumn(POS, F.col("_offset") + F.col("_rn"))
            .drop("_offset", "_rn", _BUCKET, *[f"_o_{c}" for c in join_cols]))


def blocked(df: DataFrame, keys: Sequence[str], order: Sequence[str], *, before: int,
            after: int = 0, block_rows: int = DEFAULT_BLOCK_ROWS, bucket: Column | None = None,
            dedup: Sequence[str] | None = None):
    """Return ``(frame, window)`` for exact row-frame windows per key.

    ``frame`` holds each row once as its block's own row plus the neighbour
    copies; ``window`` is partitioned by key and block and ordered by
    position. Compute columns over ``window``, then call :func:`own_rows`.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("block_rows must be at least as large as the reach of the windows")
    keys = list(keys)
    numbered = number_rows(df, keys, order, bucket=bucket, dedup=dedup)
    idx = F.col(POS) - 1
    blk = F.floor(idx / F.lit(block_rows)).cast("long")
    r = idx - blk * F.lit(block_rows)
    roles = [F.struct(blk.alias(BLOCK), F.lit(OWN).alias(ROLE))]
    if before > 0:
        roles.append(F.when(r >= block_rows - before,
                            F.struct((blk + 1).alias(BLOCK), F.lit(LENT_FORWARD).alias(ROLE))))
    if after > 0:
        roles.append(F.when((r < after) & (blk > 0),
                            F.struct((blk - 1).alias(BLOCK), F.lit(LENT_BACK).alias(ROLE))))
    placed = numbered.withColumn("_place", F.explode(F.filter(F.array(*roles), lambda x: x.isNotNull())))
    placed = placed.withColumn(BLOCK, F.col("_place")[BLOCK]).withColumn(ROLE, F.col("_place")[ROLE]).drop("_place")
    window = Window.partitionBy(*keys, BLOCK).orderBy(POS)
    return placed, window


def own_rows(df: DataFrame, keep_pos: bool = False) -> DataFrame:
    """Keep each block's own rows and drop the helper columns."""
    out = df.filter(F.col(ROLE) == OWN).drop(BLOCK, ROLE)
    return out if keep_pos else out.drop(POS)


def trailing(window, k: int):
    """Frame of the last ``k`` rows up to and including the current one."""
    return window.rowsBetween(1 - k, 0)


def times_at(rows: DataFrame, time: str, ranks: Sequence[int]) -> list:
    """For each of ``ranks``, the earliest ``time`` at or before which at least that many rows lie.

    Rows are counted by day; only the days that hold a rank are counted by moment. NULL times don't count.
    """
    day = F.date_trunc("day", F.col(time)).alias("_day")
    timed = rows.filter(F.col(time).isNotNull()).select(day, F.col(time).alias("_time"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    days = timed.groupBy("_day").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    holds = F.exists(F.array(*map(F.lit, ranks)), lambda r: (r > F.col("_before")) & (r <= F.col("_before") + F.col("_n")))
    upto = F.sum("_n").over(Window.partitionBy("_day").orderBy("_time"))
    moments = (timed.join(days.filter(holds).select("_day", "_before"), "_day").groupBy("_day", "_before", "_time")
               .agg(F.count(F.lit(1)).alias("_n")).withColumn("_upto", F.col("_before") + upto))
    found = moments.agg(*(F.min(F.when(F.col("_upto") >= r, F.col("_time"))).alias(str(i)) for i, r in enumerate(ranks)))
    return list(found.first())
