"""Text quality: hashed word and character n-gram vectors, averaged per document, with a softmax on top."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.texts import LOWER, SPACED, Texts, blocks
from candlewick.session import ship_package

BUCKETS = 1 << 16
WIDTH = 12
EPOCHS = 6
RATE = 0.4

_SPACE = np.where(SPACED, LOWER, 32).astype(np.uint32)


def features(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and three-byte character n-grams, end to end, and their offsets.

    The n-grams take white space as one character, so they mark where words begin and end.
    A word that repeats the one before it goes to bucket 0, whatever the word.
    """
    texts = Texts.of(array)
    words = texts.words(SPACED)
    data = _SPACE[texts.data]
    grams = np.zeros(len(data), np.uint32)
    grams[2:] = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1)
    grams = (grams >> np.uint32(16)) % np.uint32(BUCKETS)
    inside = np.arange(len(data)) - np.repeat(texts.offsets[:-1], np.diff(texts.offsets)) >= 2
    gram_at = np.concatenate([[0], np.cumsum(inside)])[texts.offsets]
    offsets = gram_at + words.first
    out = np.empty(offsets[-1], np.uint32)
    owner = words.text_of()
    is_word = np.zeros(len(out), bool)
    is_word[np.arange(len(words)) + gram_at[owner]] = True
    hashes = words.hashes(lower=True)
    again = np.zeros(len(words), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    out[is_word] = np.where(again, np.uint64(0), hashes % np.uint64(BUCKETS))
    out[~is_word] = grams[inside]
    return out, offsets


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 11) -> np.ndarray:
    """Train by stochastic gradient descent; returns what each bucket adds to the log odds of label 1, and the bias.

    The average of vectors is followed by a linear layer, so after training each
    bucket's vector can be replaced by its product with that layer.
    """
    bags = []
    for start, part in blocks(texts):
        ids, offsets = features(part)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if b > a:
                own, n = np.unique(ids[a:b], return_counts=True)
                bags.append((own.astype(np.int32), (n / (b - a)).astype(np.float32), int(labels[start + i])))
    random = np.random.default_rng(seed)
    vectors = (random.random((BUCKETS, WIDTH), np.float32) - 0.5) / WIDTH
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    for turn in range(EPOCHS * len(bags)):
        if turn % len(bags) == 0:
            order = random.permutation(len(bags))
        rate = np.float32(RATE * (1 - turn / (EPOCHS * len(bags))))
        ids, share, label = bags[order[turn % len(bags)]]
        hidden = share @ vectors[ids]
        z = hidden @ layer + bias
        error = np.exp(z - z.max())
        error /= error.sum()
        error[label] -= 1
        back = layer @ error
        layer -= rate * np.outer(hidden, error)
        bias -= rate * error * np.float32(0.1)
        # A document's step is spread over its features, more of it to those that are frequent in it.
        vectors[ids] -= np.outer(share * (rate / (share @ share)), back)
    odds = vectors @ (layer[:, 1] - layer[:, 0])
    return np.append(odds, bias[1] - bias[0]).astype(np.float32)


def train(rows: DataFrame) -> np.ndarray:
    """Fit on ``text`` and ``label`` (0 or 1) of a bounded sample, in one task. Without a row all scores are 0.5.

    If there is a ``weight``, the bias is set right for the mix of labels that the sample stands for.
    """
    ship_package(rows.sparkSession)
    weight = F.col("weight") if "weight" in rows.columns else F.lit(1.0).alias("weight")

    def run(batches):
        batches = list(batches)
        if batches:
            labels, weights = (np.concatenate([b[c] for b in batches]) for c in ("label", "weight"))
            odds = fit(pa.concat_arrays([b["text"] for b in batches]), labels)
            if len(np.unique(labels)) == 2:
                odds[-1] += np.log(weights[labels == 1].mean() / weights[labels == 0].mean())
            yield pa.RecordBatch.from_arrays([pa.array([odds.tobytes()])], ["odds"])

    ordered = rows.select("text", "label", weight).repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    found = ordered.mapInArrow(run, "odds binary").collect()
    return np.frombuffer(found[0].odds, np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def with_quality(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 by the whole ``text``. Null counts as empty.

    An empty text gets what the model gives without any word. Rows and other columns stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for _, part in blocks(text):
            ids, offsets = features(part)
            total = np.concatenate([[0], np.cumsum(shared.value[ids], dtype=np.float64)])[offsets]
            out.append(np.diff(total) / np.maximum(np.diff(offsets), 1) + shared.value[-1])
        return pa.array(1 / (1 + np.exp(-np.concatenate(out))))

    return docs.withColumn("quality_score", score("text"))
