"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.jobs import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (``node``, ``component``), one row per node.

    ``links`` has the columns ``a`` and ``b``, in any order and number, of equal
    type. Nodes hang themselves on their smallest neighbour, from above and from
    below by turns, until every component is a star; the rounds grow with the
    logarithm of its size. Each round is written, so lost executors cost one round.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "edges")
    state = None
    while True:
        both = edges.unionAll(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        wide = (both.join(least, "node").filter("other > node")
                .select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct())
        least = wide.groupBy("hi").agg(F.min("lo").alias("least"))
        near = wide.join(least, "hi").filter("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = stored(near.unionAll(least.toDF("hi", "lo")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == state or not now[0]:
            roots = edges.select("lo").distinct()
            return edges.toDF("node", "component").unionAll(roots.select("lo", "lo"))
        state = now
