"""How filters of a corpus overlap: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import ship_package

#: Each filter and its bit in a document's set of failed ones.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

#: What is counted of the documents: all, those labelled good, and those labelled toxic.
COUNTS = ("n", "good", "toxic")

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def with_failures(docs: DataFrame) -> DataFrame:
    """Add ``failed``, the bits of the filters A to D that each ``text`` fails; null counts as empty.

    A: under 200 words. B: less than half of the words are different. C: more than
    3 in 100 characters are capitals A-Z. D: it has one of ``#$%&*|``.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    sizes = words.withColumns({"_n": F.size("_words"), "_different": F.size(F.array_distinct("_words"))})
    fails = {
        "A": F.col("_n") < 200,
        "B": 100 * F.col("_different") < 50 * F.col("_n"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    failed = sum((F.when(fail, FILTERS[name]).otherwise(0) for name, fail in fails.items()), F.lit(0))
    return sizes.withColumn("failed", failed).drop("_words", "_n", "_different")


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`COUNTS` of documents by ``part`` (their ``lang``, null: empty) and ``failed`` (bits of `FILTERS`).

    Filter E fails a document whose text a smaller ``doc_id`` has, too, anywhere in
    ``docs``. Rows that share a ``doc_id`` don't fail each other, and a null one takes no part in E.
    Of repeated labels, one that says 1 counts.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))))
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    rows = with_failures(own).select(
        "doc_id", "part", "failed", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    # A document with its repeated rows, then all documents of a part with one text: large groups of copies
    # shrink to a few rows before the smallest doc_id is looked up.
    each = (rows.join(marks, "doc_id", "left").groupBy("doc_id", "digest", "part", "failed")
            .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:])))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", *COUNTS))
    unnamed = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0))
    texts = each.groupBy("digest", "part", "failed").agg(
        *(F.sum(c).alias(c) for c in COUNTS), F.min(named).alias("first"), unnamed.alias("unnamed"))
    texts = texts.withColumn("least", F.min("first.doc_id").over(Window.partitionBy("digest")))  # a row for each part
    is_first = F.col("first.doc_id") == F.col("least")
    stays = [F.when(is_first, F.col(f"first.{c}")).otherwise(0) + (F.col("unnamed") if c == "n" else 0) for c in COUNTS]
    split = F.array(F.struct("failed", *(s.alias(c) for s, c in zip(stays, COUNTS, strict=True))),
                    F.struct((F.col("failed") + FILTERS["E"]).alias("failed"),
                             *((F.col(c) - s).alias(c) for s, c in zip(stays, COUNTS, strict=True))))
    return (texts.select("part", F.inline(split)).groupBy("part", "failed")
            .agg(*(F.sum(c).alias(c) for c in COUNTS)))


def fair_shares(removed: list[int]) -> list[Fraction]:
    """Shapley values of the filters, exactly, from what each coalition of them removes.

    ``removed`` has a number for each set of bits. The values are those that come
    nearest to all coalitions under the Shapley kernel while they sum to what all
    filters remove: the solution of the normal equations with that constraint.
    """
    n = len(removed).bit_length() - 1
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if coalition >> i & 1]
        for i in inside:
            rows[i][n + 1] += weight * removed[coalition]
            for j in inside:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1] = Fraction(removed[-1])
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [row[n + 1] for row in rows[:n]]


def _steps(sets: pa.Table) -> pa.Table:
    """All orders of the filters for one part, from its rows of `failure_sets`."""
    every = range(1 << len(FILTERS))
    removed = {c: [0] * len(every) for c in COUNTS}
    for row in sets.to_pylist():
        for coalition in every:
            if coalition & row["failed"]:
                for c in COUNTS:
                    removed[c][coalition] += row[c]
    total, n = sum(sets["n"].to_pylist()), removed["n"]
    shares = dict(zip(FILTERS, fair_shares(n), strict=True))
    out = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | FILTERS[name]
            here, good, toxic = (removed[c][after] - removed[c][before] for c in COUNTS)
            out.append((sets["part"][0].as_py(), "".join(order), step, total - n[after], here, n[FILTERS[name]] - here,
                        n[-1] - n[every[-1] ^ FILTERS[name]], good, toxic, int(shares[name] * factorial(len(FILTERS)))))
            before = after
    names = [column.split()[0] for column in STEPS.split(", ")]
    return pa.table([pa.array(values) for values in zip(*out, strict=True)], names).cast(pa.schema(
        [(name, pa.string() if i < 2 else pa.int32() if i == 2 else pa.int64()) for i, name in enumerate(names)]))


def filter_steps(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters removes at each step of all 120 orders, for every ``lang`` (null: empty).

    ``kept`` and ``removed`` are document counts after and at the step, ``redundant`` counts those that
    fail the filter but went earlier, ``unique_fails`` those that fail no other, ``good_lost`` and
    ``toxic_lost`` the labelled ones removed here. ``shapley`` is what the filter removes in all orders
    together. Every part has all 600 rows; a table without rows gives none.
    """
    ship_package(docs.sparkSession)
    return failure_sets(docs, labels).groupBy("part").applyInArrow(_steps, STEPS)
