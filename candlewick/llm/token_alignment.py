"""Which tokens of two tokenizers end at the same places of a text, and how often each pair does in a corpus."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.jobs import stored
from candlewick.llm.texts import Texts, Words, portions
from candlewick.session import ship_package

#: Stretches of text whose alignment a Python worker remembers; beyond that it starts anew.
REMEMBERED = 500_000

_EVERY = np.ones(256, bool)
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_aligners: dict[int, Aligner] = {}


def lockstep(left: np.ndarray, left_first: np.ndarray, right: np.ndarray, right_first: np.ndarray) -> np.ndarray:
    """Pairs (i, j) of ``left[i] == right[j]`` of all lanes, in ascending order.

    Lane k has the ascending ends ``left[left_first[k]:left_first[k + 1]]`` and as many of ``right``
    as ``right_first`` says; both have at least one and the same last one. Every step moves
    one pointer of each lane, or both where the ends agree, and drops the lanes that are through.
    """
    i, j, stop = left_first[:-1].copy(), right_first[:-1].copy(), left_first[1:]
    found = [np.empty((2, 0), np.int64)]
    while len(i):
        a, b = left[i], right[j]
        same = a == b
        found.append(np.stack([i[same], j[same]]))
        i, j = i + (a <= b), j + (b <= a)
        open_ = i < stop
        if not open_.all():
            i, j, stop = i[open_], j[open_], stop[open_]
    links = np.concatenate(found, axis=1)
    return links[:, np.argsort(links[0])]


class Pieces:
    """The bytes that each id of a tokenizer stands for."""

    def __init__(self, values: list[bytes]):
        self.sizes = np.array([len(v) for v in values], np.int64)
        self.at = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(values), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.data[np.arange(sizes.sum()) + np.repeat(self.at[ids] - (np.cumsum(sizes) - sizes), sizes)]


def _byte_letters() -> dict[str, int]:
    """The letters in which byte-level vocabularies write bytes: visible Latin-1 as it is, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) that adds a space.

    Neither makes a token across a space behind a visible character, so texts are
    cut there and each different stretch is encoded and aligned once.
    """

    def __init__(self, spec: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        letters = _byte_letters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.pieces_a = Pieces([bytes(letters[c] for c in name) if set(name) <= letters.keys() else name.encode()
                                for name in names])
        self.pieces_b = Pieces([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                for i, p in enumerate(pieces)])
        if len(names) * len(pieces) > 1 << 32:
            raise ValueError("a pair of ids has to fit 32 bits")
        probe = [" I'll", " <s>,", "   don't", " 7up\n\n", " é."]
        if (self._ids("".join(probe[:4])) != [sum(x, []) for x in zip(*map(self._ids, probe[:4]), strict=True)]
                or any("▁" in p.lstrip("▁") for p in pieces)):
            raise ValueError("one of the tokenizers makes tokens across spaces")
        ids = [str(i) for i in range(max(len(names), len(pieces)))]
        #: An id and what follows it: another of its side, the other side, the next group.
        self.shown = np.array([i + end for end in ",|;" for i in ids], object)
        self.forget()

    def _ids(self, text: str) -> list[list[int]]:
        return [self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])]

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((4, 0), np.int64)  # tokens of A, of B, links, and whether the bytes differ
        self.links, self.link_at = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Encode and align new stretches, all at once."""
        a = [e.ids for e in self.a.encode_batch_fast(stretches, add_special_tokens=False)]
        b = self.b.encode([s[1:] for s in stretches], num_threads=1)
        sizes_a, sizes_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
        a, b = (np.fromiter((i for e in x for i in e), np.int64) for x in (a, b))
        wrong = self._differing(stretches, a, sizes_a, b, sizes_b)
        if wrong.any():
            a, b = a[np.repeat(~wrong, sizes_a)], b[np.repeat(~wrong, sizes_b)]
            sizes_a, sizes_b = sizes_a * ~wrong, sizes_b * ~wrong
        first_a, first_b = (np.concatenate([[0], np.cumsum(s[~wrong])]) for s in (sizes_a, sizes_b))
        i, j = lockstep(np.cumsum(self.pieces_a.sizes[a]), first_a, np.cumsum(self.pieces_b.sizes[b]), first_b)
        self._remember(a, b, i, j, sizes_a, sizes_b, wrong)

    def _differing(self, stretches, a, sizes_a, b, sizes_b) -> np.ndarray:
        """Which stretches are not what the bytes of their tokens give."""
        texts = [s.encode() for s in stretches]
        data, out = np.frombuffer(b"".join(texts), np.uint8), np.zeros(len(texts), bool)
        for pieces, ids, sizes in ((self.pieces_a, a, sizes_a), (self.pieces_b, b, sizes_b)):
            joined = pieces.joined(ids)
            if len(joined) != len(data) or (joined != data).any():
                total = np.concatenate([[0], np.cumsum(pieces.sizes[ids])])
                ends = total[np.cumsum(sizes)].tolist()
                for k, (start, end, text) in enumerate(zip([0, *ends], ends, texts)):
                    out[k] |= joined[start:end].tobytes() != text
        return out

    def _remember(self, a, b, i, j, sizes_a, sizes_b, wrong) -> None:
        # A group's tokens of A come first, then those of B; i and j are its last ones.
        group_a, group_b = np.searchsorted(i, np.arange(len(a))), np.searchsorted(j, np.arange(len(b)))
        order = np.empty(len(a) + len(b), np.int64)
        before = np.concatenate([[0], j + 1])
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[i], ends_b[j] = 1, 2
        each = len(self.shown) // 3
        order[np.arange(len(a)) + before[group_a]] = a + ends_a * each
        order[np.arange(len(b)) + i[group_b] + 1] = b + ends_b * each
        shown = self.shown[order].tolist()
        ends = np.cumsum(sizes_a + sizes_b).tolist()
        self.groups += ["".join(shown[s:e])[:-1] for s, e in zip([0, *ends], ends)]
        links = np.diff(np.searchsorted(i, np.concatenate([[0], np.cumsum(sizes_a)])))
        self.counts = np.concatenate([self.counts, np.stack([sizes_a, sizes_b, links, wrong])], axis=1)
        self.link_at = np.concatenate([self.link_at, self.link_at[-1] + np.cumsum(links)])
        self.links = np.concatenate([self.links, (a[i] * len(self.pieces_b.sizes) + b[j]).astype(np.uint32)])

    def stretches(self, array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places in memory of each string's stretches, end to end, and where each string's begin."""
        texts = Texts.of(array)
        data, cuts = texts.data, np.zeros(len(texts.data), bool)
        # Latin-1 letters are visible, too; other characters might be spaces of some kind.
        cuts[2:] = (data[2:] == 32) & (_VISIBLE[data[1:-1]] | ((data[:-2] == 0xC3) & (data[1:-1] >= 0x80)))
        cuts[texts.offsets[1:] - 1] = False
        words = Words(texts, _EVERY, cuts)
        keys, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.slots) + len(keys) > REMEMBERED:
            self.forget()
        slots = np.fromiter(map(self.slots.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = data.tobytes()
            slots[new] = len(self.groups) + np.arange(len(new))
            self._learn([raw[s:e].decode() for s, e in zip(
                words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)])
            self.slots.update(zip(keys[new].tolist(), slots[new].tolist(), strict=True))
        return slots[which], words.first

    def align(self, array: pa.Array) -> pa.StructArray:
        """`Alignments` of each string: counts, the digest of its groups, and its links as 4-byte numbers."""
        total = np.zeros((4, len(array)), np.int64)
        digests: dict[int, hashlib._Hash] = {}
        links: dict[int, list[bytes]] = {}
        for rows, portion in portions(array):
            slots, first = self.stretches(portion)
            total[:, rows] += np.add.reduceat(self.counts[:, slots], first[:-1], axis=1)
            sizes = self.link_at[slots + 1] - self.link_at[slots]
            at = np.concatenate([[0], np.cumsum(sizes)])
            linked = self.links[np.arange(at[-1]) + np.repeat(self.link_at[slots] - at[:-1], sizes)]
            for row, s, e in zip(rows.tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                groups = ";".join([self.groups[k] for k in slots[s:e].tolist()])
                if row in digests:
                    digests[row].update(b";")
                digests.setdefault(row, hashlib.sha256()).update(groups.encode())
                links.setdefault(row, []).append(linked[at[s]:at[e]].astype("<u4").tobytes())
        good = (total[3] == 0) & (total[0] > 0)
        total *= good
        rows = range(len(array))
        return pa.StructArray.from_arrays(
            [pa.array(total[0]), pa.array(total[1]), pa.array(total[2]),
             pa.array([digests[r].hexdigest() if good[r] else "" for r in rows], pa.string()),
             pa.array([b"".join(links[r]) if good[r] else b"" for r in rows], pa.binary())],
            ["n_a", "n_b", "n_links", "groups_sha256", "links"])


def _aligner(files: Broadcast) -> Aligner:
    """This worker's aligner, kept for its later tasks."""
    spec, model = files.value
    key = zlib.crc32(model, zlib.crc32(spec.encode()))
    if key not in _aligners:
        _aligners[key] = Aligner(spec, model)
    return _aligners[key]


def with_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens that two tokenizers make of a space and each whole ``text``.

    Returns ``doc_id`` and, for each row: ``n_a`` and ``n_b`` tokens, ``n_groups`` (stretches
    between places where tokens of both end), ``n_links`` (pairs that end together), ``groups_sha256``
    (of ``a1,a2|b1;a3|b2``: ids of A and B by group), ``n_best`` (links that are the most frequent
    of their B id in the whole corpus, ties included) and ``count_sum`` (how often the pairs of
    all links occur in the corpus). Null and empty texts, and those that the tokens' bytes
    don't give back, have zeros and an empty string. Repeated rows all stay and count each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as spec, open(piece_file, "rb") as model:
        files = spark.sparkContext.broadcast((spec.read(), model.read()))  # two vocabularies

    @F.arrow_udf("n_a long, n_b long, n_links long, groups_sha256 string, links binary")
    def align(texts: pa.Array) -> pa.Array:
        return _aligner(files).align(texts)

    aligned = stored(docs.select("doc_id", align("text").alias("x")).select("doc_id", "x.*"), "aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_links(batch["links"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    # Of two tokens that end together, one ends in the other's bytes: the vocabularies bound the pairs.
    counts = (aligned.select("links").mapInArrow(count, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow())
    pairs, n = counts["pair"].to_numpy().astype(np.uint32), counts["n"].to_numpy()
    with open(piece_file, "rb") as model:
        from sentencepiece import SentencePieceProcessor

        right = pairs % SentencePieceProcessor(model_proto=model.read()).get_piece_size()
    most = np.zeros(int(right.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, right, n)
    known = spark.sparkContext.broadcast((pairs, n, n == most[right]))

    @F.arrow_udf("n_best long, count_sum long")
    def weigh(links: pa.Array) -> pa.Array:
        own, first = _links(links)
        pairs, n, best = known.value
        at = np.searchsorted(pairs, own)
        sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[first] for x in (best, n)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n_best", "count_sum"])

    return aligned.withColumn("x", weigh("links")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "x.n_best", "x.count_sum", "groups_sha256")


def _links(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in binary values, end to end, and where each value's begin."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int32)[array.offset:array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int32)
    packed = data[int(offsets[0]):int(offsets[-1])] if data else b""
    return np.frombuffer(packed, "<u4"), (offsets - offsets[0]) // 4
