"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.jobs import about
from candlewick.llm.texts import LOWER, SMALL_BLOCK, Texts, blocks
from candlewick.session import ship_package

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15

#: What a text without a letter is given.
UNDETERMINED = "und"


@cache
def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(array: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the n-grams that end at each character, for each order, where each text begins, and its letters.

    A-Z count as a-z; all characters but letters count as one. The bucket
    `BUCKETS` stands for n-grams that would begin before their text.
    """
    texts = Texts.of(array)
    chars = np.frombuffer(LOWER[texts.data].tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    letter = _is_letter()[chars]
    chars = np.where(letter, chars, 32).astype(np.uint32)
    key, out = np.zeros(len(chars), np.uint32), []
    for order in ORDERS:
        shifted = np.zeros_like(chars)
        shifted[order - 1:] = chars[:len(chars) - order + 1]
        key = (key + shifted + np.uint32(order)) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        bucket = (key >> np.uint32(3)) % np.uint32(BUCKETS)
        for back in range(order - 1):
            at = begins[:-1] + back
            bucket[at[at < begins[1:]]] = BUCKETS
        out.append(bucket)
    letters = np.concatenate([[0], np.cumsum(letter)])[begins]
    return out, begins, np.diff(letters)


@dataclass
class LanguageModel:
    """``weights`` has a row of log probabilities for each language, with a last bucket that counts nothing."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, array: pa.Array) -> pa.StructArray:
        grams, begins, letters = ngrams(array)
        sums = np.zeros((len(array), len(self.languages)))
        some = np.flatnonzero(np.diff(begins))
        for k, weights in enumerate(self.weights):
            for bucket in grams if len(some) else ():
                sums[some, k] += np.add.reduceat(weights[bucket], begins[:-1][some], dtype=np.float64)
        known = (letters > 0) & bool(self.languages)
        names, score = np.full(len(array), UNDETERMINED, object), np.zeros(len(array))
        if self.languages:
            sums += self.priors
            best = sums.argmax(axis=1)
            chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names[known] = np.array(self.languages, object)[best[known]]
            score[known] = chance[known]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["language", "score"])


def train(docs: DataFrame, rows: int = 3000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``rows`` documents of each language; null ones teach nothing.

    Without any such row the model knows no language and calls every text undetermined.
    """
    ship_package(docs.sparkSession)
    chosen = about(docs.filter("text IS NOT NULL AND lang IS NOT NULL"), rows, "lang")

    def count(batches):
        """A row of bucket counts for each language that the task has seen."""
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for start, texts in blocks(batch["text"]):
                grams, begins, _ = ngrams(texts)
                names = batch["lang"].slice(start, len(texts)).to_pylist()
                codes = {name: i for i, name in enumerate(dict.fromkeys(names))}
                owner = np.repeat([codes[n] for n in names], np.diff(begins))
                for bucket in grams:
                    table = np.bincount(owner * (BUCKETS + 1) + bucket, minlength=len(codes) * (BUCKETS + 1))
                    for name, i in codes.items():
                        seen[name] = seen.get(name, 0) + table[i * (BUCKETS + 1):(i + 1) * (BUCKETS + 1)]
                        seen[name][BUCKETS] = 0
        for name, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                              pa.array(counts[used])], ["lang", "bucket", "n"])

    found = (chosen.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BUCKETS))
    codes = {name: i for i, name in enumerate(languages)}
    counts[[codes[n] for n in names], found["bucket"].to_numpy()] = found["n"].to_numpy()
    logs = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
    return LanguageModel(languages, np.full(len(languages), 0.0),
                         np.concatenate([logs, np.zeros((len(languages), 1))], axis=1).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language`` and ``language_score`` (its probability, 0 to 1) by each whole ``text``.

    A text that is null or has no letter is `UNDETERMINED` with score 0. Rows and other columns stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language

    @F.arrow_udf("language string, score double")
    def predict(text: pa.Array) -> pa.Array:
        return pa.concat_arrays([shared.value.predict(t) for _, t in blocks(text, SMALL_BLOCK)] or [shared.value.predict(text)])

    found = docs.withColumn("_found", predict("text"))
    return found.withColumn("language", F.col("_found.language")).withColumn(
        "language_score", F.col("_found.score")).drop("_found")
