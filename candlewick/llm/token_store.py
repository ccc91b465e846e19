"""Token ids of a corpus in ORC files that can be pruned by document and read stripe by stripe."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.texts import SPACED, Texts, Words, blocks
from candlewick.session import run_folder, ship_package

#: Words whose ids a Python worker remembers, at some 40 bytes each; beyond that it starts anew.
REMEMBERED = 1_500_000

_LETTER, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP[list(b".,:;!?")] = True
_encoders: dict[int, Encoder] = {}


class Encoder:
    """Token ids of whole texts, encoding each different word once.

    That gives the ids of the whole text only where a tokenizer drops white
    space and starts anew behind it and at a stop behind a letter. ``by_word``
    says whether this one does; otherwise texts are encoded as they are.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        probe = ["aB", "don't", ",x", "7up", "é", "."]
        whole = self.tokenizer.encode(" aB  don't,x\n7up é. ", add_special_tokens=False).ids
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.by_word = (whole == [i for e in self.encode(probe) for i in e]
                        and not set(added) & set(" \t\n\v\f\r.,:;!?"))
        letters = ["the", "The", "ontiontion", "Zqxjk", "a", "w" * 30]
        #: Words of ASCII letters can skip the steps before the merges, where that gives the same ids.
        self.direct = self._merged(letters) == self.encode(letters)
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.at, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> list[list[int]]:
        merge = self.tokenizer.model.tokenize
        return [[token.id for token in merge(word.lower())] for word in words]

    def _new_words(self, words: list[str]) -> list[list[int]]:
        if not self.direct:
            return self.encode(words)
        plain = [word.isascii() and word.isalpha() for word in words]
        merged = iter(self._merged([w for w, p in zip(words, plain, strict=True) if p]))
        others = iter(self.encode([w for w, p in zip(words, plain, strict=True) if not p]))
        return [next(merged if p else others) for p in plain]

    def __call__(self, array: pa.Array, end_id: int) -> pa.ListArray:
        """The ids of each text and ``end_id``; null counts as empty."""
        texts = Texts.of(array)
        if self.by_word:
            ids, sizes = self._by_word(texts)
        else:
            found = self.encode(array.fill_null("").to_pylist())
            ids = np.fromiter((i for e in found for i in e), np.int32)
            sizes = np.array([len(e) for e in found], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
        out = np.full(offsets[-1], end_id, np.int32)
        inner = np.ones(len(out), bool)
        inner[offsets[1:] - 1] = False
        out[inner] = ids
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out))

    def _by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        cuts = np.zeros(len(texts.data), bool)
        cuts[1:] = _STOP[texts.data[1:]] & _LETTER[texts.data[:-1]]
        words = Words(texts, SPACED, cuts)
        keys, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[place] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            data = texts.data.tobytes()
            found = self._new_words([data[a:b].decode() for a, b in zip(
                words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)])
            self.keys = np.insert(self.keys, place[new], keys[new])
            self.slots = np.insert(self.slots, place[new], np.arange(len(new)) + len(self.at) - 1)
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(e) for e in found])])
            self.ids = np.concatenate([self.ids, np.fromiter((i for e in found for i in e), np.int32)])
        slots = self.slots[np.searchsorted(self.keys, keys)]
        slots = slots[which]
        sizes = self.at[slots + 1] - self.at[slots]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.at[slots] - total[:-1], sizes)]
        return ids, np.diff(total[words.first])


def _encoder(spec: str) -> Encoder:
    """This worker's encoder, kept for its later tasks."""
    key = zlib.crc32(spec.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(spec)
    return _encoders[key]


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int,
                 path: str | None = None) -> str:
    """Write the token ids of every whole text of ``docs`` as ORC, in ascending ``doc_id`` order, null first.

    Each row has ``doc_id``, ``ids`` (the text's ids and ``end_id``; null and
    empty texts have the latter alone), ``n_tokens``, ``part`` and
    ``part_start`` (ids before it in its part). Rows with the same ``doc_id``
    all stay, in the order of their texts' hashes. Other columns are not read.
    Files carry row indexes and a Bloom filter on ``doc_id``. Returns the path.
    """
    ship_package(spark)
    path = path or run_folder(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())  # one vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for start, texts in blocks(batch["text"]):
                ids = encoder(texts, end_id)
                sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                at = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(np.full(len(texts), part, np.int32)),
                     pa.array(at), pa.array(sizes), ids], ["doc_id", "part", "part_start", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
     .mapInArrow(encode, f"doc_id {kind}, part int, part_start long, n_tokens long, ids array<int>")
     .write.option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").orc(path))
    return path


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows of `write_tokens` with ``start``, the number of ids of all documents before each.

    Filters on ``doc_id`` reach the files' indexes, and large files are read by stripes in parallel.
    """
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))  # one row for each write task
    before = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned crc32 of the ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        offsets, data = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.int64())

    return tokens.withColumn("ids_crc32", checksum("ids")).drop("ids")
