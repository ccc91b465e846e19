"""Find passages of benchmark items in documents, and cut them out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.phrase_index import PhraseIndex
from candlewick.llm.texts import ALNUM, Texts, blocks
from candlewick.session import ship_package

#: Characters of benchmark text searched for at once. A larger benchmark takes several passes over the documents.
PASS_CHARS = 16_000_000


class Phrases:
    """The windows of ``width`` words of benchmark items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        words = Texts.of(pa.array([text for _, text in items], pa.string())).words(ALNUM)
        hashes = words.hashes(lower=True)
        self.vocabulary = np.unique(hashes)
        symbols = np.searchsorted(self.vocabulary, hashes).astype(np.int32)
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if b > a:
                size = min(width, b - a)
                windows = np.lib.stride_tricks.sliding_window_view(symbols[a:b], size)
                by_length.setdefault(int(size), []).append((item, windows))
        self.names = np.array([name for name, _ in items], object)
        #: For each length: different windows, and for each of them the items that have it.
        self.groups = []
        for _, found in sorted(by_length.items()):
            windows, which = np.unique(np.concatenate([w for _, w in found]), axis=0, return_inverse=True)
            owner = np.repeat([i for i, _ in found], [len(w) for _, w in found])
            pairs = np.unique(np.stack([which.ravel(), owner]), axis=1)
            self.groups.append((windows, np.searchsorted(pairs[0], np.arange(len(windows) + 1)), pairs[1]))

    def find(self, array: pa.Array, prior: pa.Array) -> pa.StructArray:
        """Index all words of one shard of texts and search it. ``prior`` has the runs of words that earlier passes have hit."""
        texts = Texts.of(array)
        words = texts.words(ALNUM)
        edge = np.zeros(len(words) + 1, np.int64)  # +1 where a hit begins, -1 behind its end
        held = prior.values.to_numpy(zero_copy_only=False) + np.repeat(
            words.first[:-1], np.diff(prior.offsets.to_numpy()))
        np.add.at(edge, held[::2], 1)
        np.add.at(edge, held[1::2], -1)
        hits = [np.empty((2, 0), np.int64)]
        if self.groups and len(words):
            own, symbols = np.unique(words.hashes(lower=True), return_inverse=True)
            begins = np.unique(words.first[:-1])
            index = PhraseIndex(symbols + 1, begins[begins < len(words)], len(own) + 1)
            # What the shard calls each benchmark word; 0 is one that it doesn't have.
            at = np.minimum(np.searchsorted(own, self.vocabulary), len(own) - 1)
            known = np.where(own[at] == self.vocabulary, at + 1, 0)
            for windows, first, owner in self.groups:
                some = np.arange(len(windows))
                for column in windows.T:
                    some = some[known[column[some]] > 0]
                which, where = index.search(known[windows[some]])
                which = some[which]
                np.add.at(edge, where, 1)
                np.add.at(edge, where + windows.shape[1], -1)
                text = np.searchsorted(words.first, where, "right") - 1
                pairs = np.unique(np.stack([text, which]), axis=1)
                many = first[pairs[1] + 1] - first[pairs[1]]
                item = np.arange(many.sum()) + np.repeat(first[pairs[1]] - np.cumsum(many) + many, many)
                hits.append(np.stack([np.repeat(pairs[0], many), owner[item]]))
        hit = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
        joint = np.zeros(len(words) + 1, bool)
        joint[words.first] = True
        run_from = np.flatnonzero(hit[1:] & (~hit[:-1] | joint))
        run_to = np.flatnonzero(hit[:-1] & (~hit[1:] | joint))
        owner = np.searchsorted(words.first, run_from, "right") - 1
        runs = (np.stack([run_from, run_to], axis=1) - words.first[owner][:, None]).ravel()
        pairs = np.unique(np.concatenate(hits, axis=1), axis=1)
        lists = lambda of, each, values: pa.ListArray.from_arrays(
            pa.array(np.searchsorted(of, np.arange(len(texts) + 1)) * each, pa.int32()), values)
        return pa.StructArray.from_arrays(
            [pa.array(words.per_text), lists(owner, 2, pa.array(runs, pa.int32())),
             lists(pairs[0], 1, pa.array(self.names[pairs[1]], pa.string()))], ["n_words", "runs", "items"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add ``hits`` to documents: which of their words stand in a passage that a benchmark item has, too.

    Texts are compared by lower-cased (A-Z) words of digits, letters and
    non-ASCII characters. A passage is ``width`` consecutive words of an item; an
    item of fewer words is a passage as a whole, one without words is none. Each
    batch of documents becomes an index that is searched for all passages.

    ``hits`` has ``n_words``, ``runs`` (first word and the one behind the last, by
    turns, of each merged span) ``items`` (``item_id`` as text, sorted; an item
    without an id still marks words) and ``rest`` (the text without these words, null if none is hit). Null and empty texts have no words. Rows,
    repeated ones too, and other columns stay as they are. ``benchmark`` is the
    stated set of queries; it is read in passes of bounded size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    hits = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("runs"),
                    F.array().cast("array<string>").alias("items"),
                    F.lit(None).cast("string").alias("rest"))
    for items in _passes(benchmark):
        find = _finder(spark.sparkContext.broadcast(Phrases(items, width)))  # at most PASS_CHARS of text
        hits = find("text", hits)
    return docs.withColumn("hits", hits)


def _finder(phrases: Broadcast) -> Callable[..., Column]:
    """A function of ``text`` and the hits of earlier passes that adds those of ``phrases``."""

    @F.arrow_udf("n_words long, runs array<int>, items array<string>, rest string")
    def find(text: pa.Array, before: pa.Array) -> pa.Array:
        runs = before.field("runs")
        found = [phrases.value.find(shard, runs.slice(start, len(shard))) for start, shard in blocks(text)]
        found = pa.concat_arrays(found or [phrases.value.find(text, runs)])
        items = [sorted({*a, *b} - {None}) if a or b else [] for a, b in zip(
            before.field("items").to_pylist(), found.field("items").to_pylist(), strict=True)]
        hit = np.diff(found.field("runs").offsets.to_numpy()) > 0
        rest = [_rest(text[i].as_py(), found.field("runs")[i].as_py()) if cut else None for i, cut in enumerate(hit.tolist())]
        return pa.StructArray.from_arrays(
            [found.field("n_words"), found.field("runs"), pa.array(items, pa.list_(pa.string())),
             pa.array(rest, pa.string())], ["n_words", "runs", "items", "rest"])

    return find.asNondeterministic()  # else a filter on the hits would search all texts once more


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most `PASS_CHARS` characters, or one longer item; one list for an empty benchmark."""
    items, size, any_yet = [], 0, False
    rows = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")))
    for name, text in rows.toLocalIterator():
        if items and size + len(text) > PASS_CHARS:
            yield items
            items, size, any_yet = [], 0, True
        items.append((name, text))
        size += len(text)
    if items or not any_yet:
        yield items


def _rest(text: str, runs: list[int]) -> str:
    """A text without the given runs of words; what stood around them is joined by a line end."""
    data, words = text.encode(), Texts.of(pa.array([text])).words(ALNUM)
    edges = [0, *(e for a, b in zip(runs[::2], runs[1::2], strict=True)
                  for e in (int(words.starts[a]), int(words.ends[b - 1]))), len(data)]
    pieces = (data[a:b].decode().strip() for a, b in zip(edges[::2], edges[1::2], strict=True))
    return "\n".join(p for p in pieces if p)
