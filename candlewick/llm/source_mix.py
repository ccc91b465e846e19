"""Mix sources to target weights: systematic sampling of whole documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.jobs import shielded, stored

#: White space that parts words.
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[str | None, int], weight: Callable[[int], float], most: float) -> dict[str | None, float]:
    """What each source is to give of the sum of all ``sizes``.

    Sources in code-point order, null last, share by ``weight`` of their place. None
    gives over ``most`` times its size; what it can't is shared among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    sharing, left, out = {s: weight(i) for i, s in enumerate(order)}, float(sum(sizes.values())), {}
    while sharing:
        unit = left / sum(sharing.values())
        full = [s for s, w in sharing.items() if w * unit > most * sizes[s]]
        if not full:
            return out | {s: w * unit for s, w in sharing.items()}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
            del sharing[s]
    return out


def with_copies(docs: DataFrame, weight: Callable[[int], float] = lambda place: place % 3 + 1, most: int = 3,
                seed: str = "mix") -> DataFrame:
    """Add ``copies``, how often a mix takes each document, with ``size``, ``source_size`` and ``target``.

    ``size`` counts the words of ``text`` (null: 0), ``source_size`` those of its
    ``source``, and ``target`` is what the source is to give (see `targets`). Each
    document of a source is expected target / source_size times. These numbers are
    summed up in an order by size, with one random offset for the source, and a
    document is taken once for each whole number that its step crosses: so never more
    than ``most`` times, and each range of sizes in proportion. Reruns agree. Repeated
    rows are documents of their own. Sources without a word give nothing.

    A source's order is cut into blocks by size and hash, at most some 100,000 of
    them, so that no task sorts a whole source. Columns of the added names are replaced.
    """
    docs = (docs.drop("source_size", "target", "copies")
            .withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"))
            .withColumn("_source", F.coalesce("source", F.lit("")))
            .withColumn("_unnamed", F.col("source").isNull())
            .withColumn("_draw", F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)))
            .withColumn("_bin", F.floor(F.log2(F.col("size") + 1) * 16))
            .withColumn("_part", F.pmod("_draw", F.lit(256))))
    source, block = ["_source", "_unnamed"], ["_source", "_unnamed", "_bin", "_part"]
    counts = stored(docs.groupBy(*block).agg(F.count("*").alias("_n"), F.sum("size").alias("_size")), "mix-blocks")
    totals = counts.groupBy(*source).agg(F.sum("_size")).collect()  # one row for each source
    sizes = {None if unnamed else name: size for name, unnamed, size in totals}
    goal = targets(sizes, weight, most)
    plan = docs.sparkSession.createDataFrame(
        [(s or "", s is None, sizes[s], goal[s]) for s in sizes],
        "_source string, _unnamed boolean, source_size long, target double")
    before = Window.partitionBy(*source).orderBy("_bin", "_part")
    counts = (counts.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).join(plan, source)
              .select(*block, "_before", "source_size", "target"))
    # Places and the join go by the same columns, none of them null, so that the texts are shuffled and sorted once.
    within = Window.partitionBy(*block).orderBy("size", "_draw", F.xxhash64("text"))
    ranked = docs.withColumn("_place", F.row_number().over(within))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    step = lambda place: F.floor(place * rate + offset)
    place = F.col("_before") + F.col("_place")
    return (ranked.join(counts, block).withColumn("copies", (step(place) - step(place - 1)).cast("long"))
            .drop(*block, "_draw", "_place", "_before"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as `with_copies` takes it."""
    own, back = shielded(docs, "doc_id", "text", "source")
    return with_copies(own, **settings).select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*back)
