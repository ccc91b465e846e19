"""Near-duplicate documents by word shingles: MinHash buckets propose links, whole shingle sets confirm them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.jobs import stored
from candlewick.llm.texts import SMALL_BLOCK, SPACED, Texts, blocks, mix
from candlewick.session import ship_package

#: Hashes in a signature, and the most that make up a band.
BINS, MOST_ROWS = 256, 64

#: Chance that two sets which are just similar enough share no band.
MISSED = 4e-5

#: Bytes of a shingle's hash that are kept to confirm links.
KEPT = 5

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, MOST_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Row i: the order in which the bin i, when empty, asks the others for a value.
_ASK = np.stack([_RANDOM.permutation(BINS) for _ in range(BINS)])


def layout(percent: int) -> tuple[int, int]:
    """Bands, and bins in each: as many bins as `MISSED` allows at that similarity, then as few bands."""
    for rows in range(MOST_ROWS, 0, -1):
        for bands in range(1, BINS // rows + 1):
            if (1 - (percent / 100) ** rows) ** bands <= MISSED:
                return bands, rows
    return BINS, 1


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's different shingles of ``size`` lower-cased words, end to end, and their offsets.

    A text with fewer words is one shingle; one without words has none.
    """
    words = texts.words(SPACED)
    hashes = words.hashes(lower=True)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    full = np.full(len(hashes), size, np.uint64)
    for j in range(size):
        full += padded[j:j + len(hashes)] * _FACTORS[j]
    counts = np.where(words.per_text >= size, words.per_text - size + 1, np.minimum(words.per_text, 1))
    for i in np.flatnonzero((words.per_text < size) & (counts > 0)):
        few = hashes[words.first[i]:words.first[i + 1]]
        full[words.first[i]] = (few * _FACTORS[:len(few)]).sum() + np.uint64(len(few))
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.concatenate([[0], np.cumsum(counts)])
    full = mix(full[np.arange(at[-1]) + (words.first[:-1] - at[:-1])[owner]])
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        full[a:b].sort()
    new = np.ones(len(full), bool)
    new[1:] = (full[1:] != full[:-1]) | (owner[1:] != owner[:-1])
    return full[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of sets with at least one value: a row of `BINS` hashes for each.

    A bin has the least hash of its range. An empty one copies the first that has a
    value in a random order of its own, the same for all sets (optimal densification).
    """
    table = np.zeros((len(offsets) - 1, BINS), np.uint64)
    place = (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    place += np.repeat(np.arange(len(table)), np.diff(offsets)) * BINS
    first = np.flatnonzero(np.diff(place, prepend=-1))
    full = np.zeros(table.size, bool)
    full[place[first]] = True
    table.ravel()[place[first]] = values[first]
    empty = np.flatnonzero(~full)
    for turn in range(BINS):
        other = empty - empty % BINS + _ASK[empty % BINS, turn]
        found = full[other]
        table.ravel()[empty[found]] = table.ravel()[other[found]]
        empty = empty[~found]
        if not len(empty):
            break
    return table


def _sketch(array: pa.Array, size: int, bands: int, rows: int) -> pa.StructArray:
    values, offsets = shingle_sets(Texts.of(array), size)
    sizes = np.diff(offsets)
    some = sizes > 0
    node = np.zeros(len(sizes), np.int64)
    if some.any():
        node[some] = mix(np.add.reduceat(mix(values + np.uint64(9)), offsets[:-1][some])).view(np.int64)
    table = signatures(values, np.append(offsets[:-1][some], len(values)))[:, :bands * rows].reshape(-1, bands, rows)
    buckets = mix((table * _FACTORS[:rows]).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
    packed = (values >> np.uint64(64 - 8 * KEPT)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT]
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(node, mask=~some),
         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * bands)]), pa.int32()),
                                  pa.array(buckets.ravel().view(np.int64))),
         pa.LargeBinaryArray.from_buffers(
             pa.large_binary(), len(sizes),
             [None, pa.py_buffer(offsets.astype(np.int64) * KEPT), pa.py_buffer(np.ascontiguousarray(packed))])
         .cast(pa.binary())], ["n", "node", "bands", "shingles"])


def _unpacked(value: bytes) -> np.ndarray:
    wide = np.zeros((len(value) // KEPT, 8), np.uint8)
    wide[:, :KEPT] = np.frombuffer(value, np.uint8).reshape(-1, KEPT)
    return wide.view("<u8").ravel()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) of nodes whose sets have a similarity of ``percent`` hundredths or more."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        last, held = None, None
        for a, b in zip(left, right, strict=True):
            b = b.as_buffer()
            if last is None or not b.equals(last):
                last, held = b, _unpacked(b)
            both = np.sort(np.concatenate([_unpacked(a.as_buffer()), held]))
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())

    return (pairs.join(sets.toDF("a", "n_a", "set_a"), "a").join(sets.toDF("b", "n_b", "set_b"), "b")
            .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .filter(similar("set_a", "set_b")).select("a", "b"))


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` of different components that may be similar enough, by prefix filtering.

    Order each set from rare to common shingles: two sets with that similarity
    share one within the first n - ceil(n * percent / 100) + 1 of each. Copies of one
    text have in common what is frequent, so few pairs share what is rare.
    """

    @F.arrow_udf("array<long>")
    def unpacked(shingles: pa.Array) -> pa.Array:
        values = [_unpacked(s.as_buffer()).astype(np.int64) for s in shingles]
        at = np.concatenate([[0], np.cumsum([len(v) for v in values])])
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([*values, np.empty(0, np.int64)])))

    rows = stored(sets.select("node", "component", "n", F.explode(unpacked("shingles")).alias("shingle")), "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.coalesce("uses", F.lit(1)), "shingle"))
    rare = rows.join(common, "shingle", "left").withColumn("place", place)
    rare = rare.filter(F.col("uses").isNotNull() & (
        F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)).select("shingle", "node", "component", "n", "place")
    parts = rare.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    rare = stored(rare.join(parts.select("shingle"), "shingle", "left_semi"), "rare-shingles")
    other = rare.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "place")))
    shared = F.ceil((F.col("n") + F.col("n_b")) * percent / (100 + percent))  # what sets of these sizes need
    return rare.join(other, "shingle").filter(
        (F.col("node") < F.col("node_b")) & (F.col("component") != F.col("component_b"))
        & (F.col("place") <= F.col("n") - shared + 1) & (F.col("place_b") <= F.col("n_b") - shared + 1)
    ).select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, row: str | None = None) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a similarity of ``percent`` hundredths or more.

    Words are split at white space and A-Z lower-cased. A text with fewer words is
    one shingle; null texts and texts without words have none and stay alone.
    Returns one row per document, in any order: ``doc_id``, ``text_hash``
    (xxhash64 of the text), ``n_shingles``, ``component_id`` (smallest ``doc_id``
    that can be reached through links, itself included) and ``kept``, which is true for
    exactly one row of each group: of those with that ``doc_id``, the first by
    ``text_hash`` and then by row. Other columns are not read, but for the one that
    ``row`` names: a stored number of each row, which is returned, too. A null ``doc_id``
    is never the smallest unless its group has no other, and then ``component_id`` is null.

    Equal sets count once. In each bucket, all sets are compared with its most central one, the hub.
    Where a bucket still holds sets of several components, those of them are compared,
    too, that share a rare shingle, as similar ones must.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows_each = layout(percent)

    @F.arrow_udf("n long, node long, bands array<long>, shingles binary")
    def sketch(text: pa.Array) -> pa.Array:
        return pa.concat_arrays([_sketch(shard, size, bands, rows_each) for _, shard in blocks(text, SMALL_BLOCK)]
                                or [_sketch(text, size, bands, rows_each)])

    number = F.col(row) if row else F.monotonically_increasing_id()
    docs = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s"), number.alias("row"))
                  .select("doc_id", "text_hash", "s.*", "row"), "sketches")
    nodes = stored(docs.filter("n > 0").select("node", "row", "bands").dropDuplicates(["node"]), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(buckets, "bucket"), "members")
    # A set that shares its buckets with many others is central in its group, so the fullest buckets' sets are hubs.
    central = members.groupBy("node").agg(F.struct(-F.sum("n"), "node").alias("turn"))
    members = stored(members.join(central, "node"), "members")
    rows = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "row")
    sets = stored(docs.select("row", "n", "shingles").join(rows, "row").select("node", "n", "shingles"), "sets")

    first = members.groupBy("bucket").agg(F.min("turn").alias("hub"))
    pairs = members.join(first, "bucket").filter("turn != hub").select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
    links = stored(_confirmed(pairs.distinct(), sets, percent), "links")
    found = stored(components(links), "components")
    # In a bucket of three or more that is still in parts, sets other than the hub may be linked, too.
    labelled = members.filter("n > 2").join(found, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    open_ = labelled.join(split, "bucket", "left_semi").select("node", "component").distinct()
    more = _confirmed(_sharing_rare(sets.join(open_, "node"), percent), sets, percent)
    found = stored(components(links.unionAll(more)), "components")

    turn = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row")
    smallest = (docs.filter("n > 0").groupBy("node").agg(F.min(turn).alias("least"))
                .join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = smallest.groupBy("component").agg(F.min("least").alias("first"))
    groups = smallest.join(least, "component").select(
        "node", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    kept = (F.col("n") == 0) | (F.col("row") == F.col("first_row"))
    return docs.select("doc_id", "text_hash", "n", "node", "row").join(groups, "node", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), own.alias("component_id"), kept.alias("kept"),
        *([F.col("row").alias(row)] if row else []))
