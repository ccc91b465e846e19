"""Token counts of whole texts, by merging all different pieces of text of a block at once in numpy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.texts import Texts, Words, portions
from candlewick.session import ship_package

SPACE = "▁"

_NEVER = np.iinfo(np.int64).max
_EVERY = np.ones(256, bool)
_vocabularies: dict[int, PieceVocabulary] = {}


class PieceVocabulary:
    """The merges of a SentencePiece BPE model as arrays.

    Such a model starts from single characters and joins, again and again, the
    two neighbours that make the piece of the best score, the leftmost first.
    A character that the vocabulary lacks counts as one token for each of its bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        pieces = {library.id_to_piece(i): -library.get_score(i) for i in every if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        if (library.normalize("a  Å ") != f"{SPACE}a{SPACE * 2}Å{SPACE}"
                or not any(library.is_byte(i) for i in every)):
            raise ValueError("needs a model that keeps texts as they are behind one more space and falls back to bytes")
        letters = {c for piece in pieces for c in piece}
        symbols = {s: i for i, s in enumerate(sorted(pieces.keys() | letters))}
        #: Symbols are numbered; this one stands for all characters without a piece that holds them.
        self.unknown = len(symbols)
        ranks = {score: i for i, score in enumerate(sorted(set(pieces.values())))}
        made = {}
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    made[left * (self.unknown + 1) + right] = ranks[score], symbols[piece]
        # Two symbols make a piece if their key is found; its rank and symbol stand at the same place.
        self.keys = np.array(sorted(made), np.int64)
        self.ranks, self.made = np.array([made[k] for k in self.keys.tolist()] or [(0, 0)], np.int64).T
        self.symbol = np.full(0x110000, self.unknown, np.int32)
        self.bytes = np.zeros(0x110000, np.int8)  # of characters that are no piece themselves
        self.bytes[:] = np.searchsorted([0x80, 0x800, 0x10000], np.arange(0x110000), "right") + 1
        for letter in letters:
            self.symbol[ord(letter)] = symbols[letter]
            if letter in pieces:
                self.bytes[ord(letter)] = 1
        self.symbol[ord(" ")], self.bytes[ord(" ")] = symbols[SPACE], self.bytes[ord(SPACE)]
        self._find_joints([p for p in pieces if len(p) > 1], library)

    def _find_joints(self, pieces: list[str], library) -> None:
        """Which characters can stand side by side within a piece; texts can be cut everywhere else."""
        inner = sorted({c for piece in pieces for c in piece})
        kinds = {c: i + 1 for i, c in enumerate(inner)}
        self.kind = np.zeros(0x110000, np.int16)
        self.kind[[ord(c) for c in inner]] = range(1, len(inner) + 1)
        self.kind[ord(" ")] = self.space = kinds.get(SPACE, 0)
        self.joined = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for piece in pieces:
            for left, right in zip(piece, piece[1:]):
                self.joined[kinds[left], kinds[right]] = True
        # A run of spaces fills its longest piece from the left before the next one begins.
        longest = max((len(p) for p in pieces if set(p) == {SPACE}), default=1)
        whole = [SPACE * longest] * 3
        self.run = longest if library.encode(" " * (3 * longest - 1), out_type=str) == whole else 0

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and symbol of the piece that two symbols make; the rank is `_NEVER` if they make none."""
        if not len(self.keys):
            return np.full(len(left), _NEVER), np.zeros(len(left), np.int64)
        keys = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NEVER), self.made[at]

    def _cuts(self, points: np.ndarray) -> np.ndarray:
        """For each character, whether no merge can join it to the one before."""
        kind = self.kind[points]
        cut = np.ones(len(points), bool)
        cut[1:] = ~self.joined[kind[:-1], kind[1:]]
        if self.run:
            space = kind == self.space
            begins = np.flatnonzero(space & np.concatenate([[True], ~space[:-1]]))
            at = np.flatnonzero(space)
            place = at - begins[np.searchsorted(begins, at, "right") - 1]
            cut[at[place % self.run == 0]] |= place[place % self.run == 0] > 0
        return cut

    def count(self, array: pa.Array) -> np.ndarray:
        """Tokens of each string as it stands, each different piece between two cuts merged once."""
        texts = Texts.of(array)
        points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
        cuts = np.zeros(len(texts.data), bool)
        cuts[begins] = self._cuts(points)
        parts = Words(texts, _EVERY, cuts)
        _, first, which = np.unique(parts.hashes(), return_index=True, return_inverse=True)
        starts = np.searchsorted(begins, parts.starts[first])
        sizes = np.searchsorted(begins, parts.ends[first]) - starts
        at = np.cumsum(sizes) - sizes
        points = points[np.arange(sizes.sum()) + np.repeat(starts - at, sizes)]
        extra = np.add.reduceat(self.bytes[points], at, dtype=np.int64) - sizes if len(sizes) else sizes
        total = np.concatenate([[0], np.cumsum((self.merge(self.symbol[points], sizes) + extra)[which])])
        return np.diff(total[parts.first])

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many symbols are left of each sequence; ``symbols`` has them end to end, none is empty.

        Each step joins the pairs of the lowest rank of every sequence at once, and
        lets go of the sequences in which nothing can be joined any more.
        """
        left, lanes = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
        ranks, made = self.pairs(symbols, np.append(symbols[1:], self.unknown))
        ranks[np.cumsum(sizes) - 1] = _NEVER
        while len(lanes):
            ends = np.cumsum(sizes)
            best = np.minimum.reduceat(ranks, ends - sizes)
            lane = np.repeat(np.arange(len(lanes)), sizes)
            done = best == _NEVER
            left[lanes[done]] = sizes[done]
            at = np.flatnonzero((ranks == best[lane]) & ~done[lane])
            # Of pairs that overlap, the leftmost goes first, which leaves every second one of a run.
            opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(at - np.repeat(at[opens], np.diff(np.append(opens, len(at))))) % 2 == 0]
            at = self._undisturbed(at, lane, symbols, ranks, made)
            symbols[at] = made[at]
            keep = ~done[lane]
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            changed = place[at]
            sizes = (sizes - np.bincount(lane[at], minlength=len(sizes)))[~done]
            symbols, ranks, made, lanes = symbols[keep], ranks[keep], made[keep], lanes[~done]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(sizes) - 1] = True
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            ranks[changed[last[changed]]] = _NEVER
            changed = changed[~last[changed]]
            ranks[changed], made[changed] = self.pairs(symbols[changed], symbols[changed + 1])
        return left

    def _undisturbed(self, at: np.ndarray, lane: np.ndarray, symbols: np.ndarray, ranks: np.ndarray,
                     made: np.ndarray) -> np.ndarray:
        """Those pairs of a step that come before any new pair of the same or a lower rank does."""
        lanes = lane[at]
        several = np.flatnonzero(np.bincount(lanes)[lanes] > 1) if len(at) else at
        if not len(several):
            return at
        own, lanes = at[several], lanes[several]
        near = np.concatenate([[False], (own[1:] == own[:-1] + 2) & (lanes[1:] == lanes[:-1])])
        before = np.where(near, made[np.concatenate([own[:1], own[:-1]])], symbols[own - 1])
        before = np.where((own > 0) & (lane[own - 1] == lanes), before, self.unknown)
        after = np.minimum(own + 2, len(symbols) - 1)
        behind = np.where((own + 2 < len(symbols)) & (lane[after] == lanes), symbols[after], self.unknown)
        first = np.minimum(self.pairs(before, made[own])[0], self.pairs(made[own], behind)[0]) <= ranks[own]
        earlier = np.cumsum(first) - first
        opens = np.flatnonzero(np.diff(lanes, prepend=-1))
        wait = earlier > np.repeat(earlier[opens], np.diff(np.append(opens, len(own))))
        return np.delete(at, several[wait])


def vocabulary(model: bytes) -> PieceVocabulary:
    """This worker's arrays for a model, kept for its later tasks."""
    key = zlib.crc32(model)
    if key not in _vocabularies:
        _vocabularies[key] = PieceVocabulary(model)
    return _vocabularies[key]


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole ``text`` by the SentencePiece BPE model in a file.

    Counts are those of the library, without begin and end tokens; strings such as
    ``<s>`` inside a text are plain text. Null and empty texts have none. Rows and
    other columns stay; own columns of these two names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())  # one vocabulary

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        found, own = np.zeros(len(texts), np.int64), vocabulary(model.value)
        for rows, portion in portions(texts):
            np.add.at(found, rows, own.count(portion))
        return pa.array(found)

    return docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                             "n_tokens": count("text")})
