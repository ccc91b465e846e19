"""Language-model scores of texts: exact word counts, and word pairs from a log-frequency Bloom filter."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.jobs import stored
from candlewick.llm.texts import SPACED, Texts, blocks, mix
from candlewick.session import ship_package

#: Words that are sent to every worker: those that make up at least one in this many tokens.
#: There can't be more of them, however large the corpus. The others are joined.
COMMON = 4_000_000

#: The pair filter is made in parts, one for so many tokens, and probed in passes with parts of so many bytes together.
PART_TOKENS = 1_000_000
PASS_BYTES = 128 << 20

#: Each level of the filter stands for counts this many times those of the one below.
STEP = 1.3
PROBES = 4
BITS_PER_ENTRY = 10

#: Weight of the single-word estimate within that of a pair, in tokens.
PRIOR = 50.0

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)


def tokens(array: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and of its end, of the token before each, and the texts' offsets."""
    texts = Texts.of(array)
    words = texts.words(SPACED)
    offsets = words.first + np.arange(len(texts) + 1)
    out = np.full(offsets[-1], END)
    inner = np.ones(len(out), bool)
    inner[offsets[1:] - 1] = False
    out[inner] = words.hashes(lower=True)
    before = np.concatenate([[END], out[:-1]]) if len(out) else out
    return out, before, offsets


def pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + word)


class Filter:
    """Log-frequency Bloom filter: a key with level q is entered as (key, 1) to (key, q), so that q can be probed.

    An error only adds levels, each with a chance of about 1 in 100. A filter can consist
    of parts, each with the keys of one remainder; those of a part that it lacks have level 0.
    """

    def __init__(self, keys: np.ndarray, levels: np.ndarray):
        self.bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 8 + 8, np.uint8)
        self.starts, self.sizes = np.zeros(1, np.int64), np.array([len(self.bits) * 8], np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for probe in range(PROBES):
                at = self._place(keys[levels >= level], level, probe)
                np.bitwise_or.at(self.bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    @classmethod
    def joined(cls, found: dict[int, bytes], parts: int) -> Filter:
        """The filter of the ``found`` ones of so many ``parts``, given by their bits."""
        out = cls(np.empty(0, np.uint64), np.empty(0, np.int64))
        out.bits = np.frombuffer(b"".join(found.values()), np.uint8)
        out.starts, out.sizes = np.zeros(parts, np.int64), np.zeros(parts, np.uint64)
        sizes = np.array([len(bits) * 8 for bits in found.values()], np.int64)
        out.starts[list(found)], out.sizes[list(found)] = np.cumsum(sizes) - sizes, sizes
        return out

    def _part(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) % len(self.sizes)

    def _place(self, keys: np.ndarray, level: int, probe: int) -> np.ndarray:
        part = self._part(keys)
        at = mix(keys + np.uint64(level) * END) + np.uint64(probe) * (mix(keys) | np.uint64(1))
        return (at % self.sizes[part]).astype(np.int64) + self.starts[part]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """For each key the highest level up to which all are entered, or 0."""
        keys, back = np.unique(keys, return_inverse=True)
        part, out, level = self._part(keys), np.zeros(len(keys), np.int64), 0
        left = np.flatnonzero(self.sizes[part])
        # What stays the same from one level to the next is worked out once.
        held = [left, keys[left], mix(keys[left]) | np.uint64(1), self.sizes[part[left]], self.starts[part[left]]]
        while len(held[0]):
            level += 1
            held.append(mix(held[1] + np.uint64(level) * END))
            for probe in range(PROBES):
                _, _, step, size, start, first = held
                at = ((first + np.uint64(probe) * step) % size).astype(np.int64) + start
                entered = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
                if not entered.all():
                    held = [values[entered] for values in held]
            held.pop()
            out[held[0]] = level
        return out[back]


def _tally(batches: Iterator[pa.RecordBatch], keys_of) -> Iterator[pa.RecordBatch]:
    """Counts of keys, summed within the task as long as they take little memory."""
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    held: list[np.ndarray] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(held), return_counts=True) if held else (keys[:0], counts[:0])
        every = np.concatenate([keys, new])
        order = np.argsort(every, kind="stable")
        every = every[order]
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.empty(0, np.int64)
        return every[first], np.add.reduceat(np.concatenate([counts, n])[order], first) if len(first) else counts[:0]

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    for batch in batches:
        for _, texts in blocks(batch["text"]):
            held.append(keys_of(texts))
            if sum(map(len, held)) > 2_000_000:
                keys, counts = merged()
                held = []
                if len(keys) > 1_500_000:
                    yield rows()
                    keys, counts = keys[:0], counts[:0]
    keys, counts = merged()
    yield rows()


def _slot(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted ``table``; its length for keys that it lacks."""
    at = np.searchsorted(table, keys)
    return np.where(np.append(table, np.uint64(0))[at] == keys, at, len(table)) if len(table) else at


def _columns(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("key", "n").toArrow()
    keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _filter_part(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The filter of the pairs of one part, from their counts by task."""
    keys, counts = table["key"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n = np.add.reduceat(counts[order], first)
    levels = 1 + np.floor(np.log(n) / math.log(STEP) + 1e-9).astype(np.int64)
    bits = Filter(keys[first].view(np.uint64), levels).bits
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})


@dataclass
class LanguageModel:
    """Counts learned from ``n_tokens`` tokens, ``n_words`` different ones.

    ``words`` are those seen at least ``least`` times; ``counts`` (key, n) has all of
    them, and ``pairs`` (part, bits) the filter of all pairs in ``parts`` parts.
    """

    n_tokens: int
    n_words: int
    least: int
    words: np.ndarray
    word_counts: np.ndarray
    parts: int
    counts: DataFrame | None = None
    pairs: DataFrame | None = None

    @property
    def mass(self) -> float:
        return self.n_tokens + 0.1 * (self.n_words + 1)

    def passes(self) -> Iterator[Filter]:
        """The pair filter, as one or in turn in several of at most `PASS_BYTES`, or of one part."""
        sizes = self.pairs.select("part", F.length("bits").alias("size")).orderBy("part").collect()
        groups, held = [[]], 0
        for part, size in sizes:
            if groups[-1] and held + size > PASS_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(part)
            held += size
        for group in groups:
            rows = self.pairs.filter(F.col("part").between(group[0], group[-1])).toArrow() if group else None
            yield Filter.joined(dict(zip(rows["part"].to_pylist(), rows["bits"].to_pylist(), strict=True))
                                if group else {}, self.parts)

    def score(self, array: pa.Array, pairs: Filter, first: bool) -> tuple[np.ndarray, ...]:
        """Per text: tokens, common tokens, and what these add to the base score and to the score.

        Then the other words, how often ``pairs`` has each after the one before it, and their offsets.

        A text's tokens are also its contexts, in another order. So its score is the sum
        of what each token adds as a word and as a context, and of what each known pair
        adds. All but the ``first`` pass give only the latter.
        """
        word, before, offsets = tokens(array)
        at = _slot(self.words, word)
        common, n = at < len(self.words), np.append(self.word_counts, 0)[at]
        n_before = np.append(np.append(self.word_counts, 0)[_slot(self.words, before[:1])], n[:-1])
        single = (n + 0.1) / self.mass
        level = pairs.levels(pair(before, word))
        most = np.minimum(np.where(common, n, self.least - 1), np.where(n_before > 0, n_before, self.least - 1))
        joint = np.where(level > 0, np.minimum(STEP ** (level - 0.5), most), 0)
        score = np.where(common, np.log10(1 + joint / (PRIOR * single)), 0)
        base = np.where(common & first, np.log10(single), 0)
        score += base + np.where(common & first, np.log10(PRIOR / (n + PRIOR)), 0)
        add = lambda x: np.add.reduceat(x, offsets[:-1]) if len(offsets) > 1 else x[:0]
        rare = ~common & (first | (joint > 0))
        return (np.diff(offsets), add(common.astype(np.int64)), add(base), add(score),
                word[rare], joint[rare].astype(np.float32), np.concatenate([[0], np.cumsum(rare)])[offsets])


def train(docs: DataFrame) -> LanguageModel:
    """Count the words and pairs of neighbouring words of all whole texts of ``docs``; null counts as empty.

    Words are split at white space and A-Z lower-cased; each text ends with an end
    token. All words and all pairs are counted, pairs in steps of `STEP`.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("text")
    counted = texts.mapInArrow(lambda b: _tally(b, lambda t: tokens(t)[0]), "key long, n long")
    counts = stored(counted.groupBy("key").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, math.ceil(total[0] / COMMON))
    words, word_counts = _columns(counts.filter(F.col("n") >= least))  # at most COMMON rows
    parts = max(1, math.ceil(total[0] / PART_TOKENS))
    pairs = texts.mapInArrow(lambda b: _tally(b, lambda t: pair(*tokens(t)[1::-1])), "key long, n long")
    pairs = pairs.groupBy(F.pmod("key", F.lit(parts)).alias("part")).applyInArrow(_filter_part, "part long, bits binary")
    return LanguageModel(total[0], total[1], least, words, word_counts, parts, counts, stored(pairs, "pairs"))


def with_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text of ``docs``: its columns without ``text``, and

    ``n_tokens`` and ``n_known`` (those the model has counted), ``base_score`` (sum of
    the log10 of each token's smoothed share of all tokens) and ``score`` (log10 of the
    text's probability, in which each token also depends on the one before). Null counts
    as empty, which has its end token. Repeated rows stay.

    The counts of common words are at hand in every worker; the other words of the
    texts are joined with the counts of all words. The texts are read once for each
    pass of the pair filter.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(LanguageModel(
        model.n_tokens, model.n_words, model.least, model.words, model.word_counts, model.parts))

    def scored(texts: DataFrame, pairs: Filter, first: bool) -> DataFrame:
        held = spark.sparkContext.broadcast(pairs)

        @F.arrow_udf("n long, known long, base double, score double, rare array<struct<key long, joint float>>")
        def score(text: pa.Array) -> pa.Array:
            out = []
            for _, part in blocks(text):
                *sums, rare, joint, at = shared.value.score(part, held.value, first)
                rare = pa.StructArray.from_arrays([pa.array(rare.view(np.int64)), pa.array(joint)], ["key", "joint"])
                out.append(pa.StructArray.from_arrays(
                    [*map(pa.array, sums), pa.ListArray.from_arrays(pa.array(at, pa.int32()), rare)],
                    ["n", "known", "base", "score", "rare"]))
            return pa.concat_arrays(out)

        out = stored(texts.withColumn("_s", score("text")).drop("text"), "scores")
        held.unpersist()
        return out

    texts = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("_row"), "text",
                        F.monotonically_increasing_id().alias("_id"))
    passes = model.passes()
    pairs, following = next(passes), next(passes, None)
    if following is not None:  # each pass must find the same rows
        texts = stored(texts, "texts")
    rows = scored(texts, pairs, True)
    rare, sums = rows.select("_id", F.inline("_s.rare"), F.lit(True).alias("first")), []
    while following is not None:
        more = scored(texts.select("_id", "text"), following, False)
        rare = rare.unionAll(more.select("_id", F.inline("_s.rare"), F.lit(False)))
        sums.append(more.select("_id", F.lit(0), F.lit(0.0), "_s.score"))
        following = next(passes, None)

    n, first = F.coalesce("n", F.lit(0)), F.col("first")
    single = (n + 0.1) / F.lit(model.mass)
    found = rare.join(model.counts, "key", "left").select(
        "_id", (first & F.col("n").isNotNull()).cast("int").alias("known"),
        F.when(first, F.log10(single)).otherwise(0.0).alias("base"),
        (F.when(first, F.log10(single * PRIOR / (n + PRIOR))).otherwise(0.0)
         + F.log10(1 + F.least("joint", n) / (single * PRIOR))).alias("score"))
    for more in sums:
        found = found.unionAll(more)
    found = found.groupBy("_id").agg(*(F.sum(c).alias(f"_{c}") for c in ("known", "base", "score")))
    total = lambda name: F.col(f"_s.{name}") + F.coalesce(f"_{name}", F.lit(0))
    return rows.join(found, "_id", "left").select(
        "_row.*", F.col("_s.n").alias("n_tokens"), total("known").alias("n_known"),
        total("base").alias("base_score"), total("score").alias("score"))
