"""Toxicity: boosted trees over dense features of a text, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.jobs import stored
from candlewick.llm.texts import ALNUM, Texts, blocks
from candlewick.session import ship_package

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes")

#: A lexicon word is this many times likelier in toxic texts. Those of the first lexicon stand in 4 % of them or more.
ODDS, COMMON = 8.0, 0.04
#: The most words that a lexicon takes, the most telling first.
LEXICON = 5000
#: So many words to either side count as near.
NEAR = 5

_CAPITAL, _LETTER, _LOUD, _MASK = (np.zeros(256, bool) for _ in range(4))
_CAPITAL[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOUD[list(b"!?")] = True
_MASK[list(b"0123456789*@$#!|+")] = True


def _near(mark: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words that have a marked one within `NEAR` words of the same text."""
    out = mark.copy()
    for step in range(1, min(NEAR, len(mark) - 1) + 1):
        same = text[step:] == text[:-step]
        out[step:] |= mark[:-step] & same
        out[:-step] |= mark[step:] & same
    return out


def dense_features(array: pa.Array, lexicons: list[np.ndarray], second_person: np.ndarray) -> np.ndarray:
    """A row for each text: densities of both lexicons, log of the first one's hits, second-person words near a hit,
    shares of capitals and of loud and all punctuation, letters parted by a digit or sign, and log length."""
    texts = Texts.of(array)
    words = texts.words(ALNUM)
    hashes, owner = words.hashes(lower=True), words.text_of()
    hits = [np.isin(hashes, lexicon) for lexicon in lexicons]
    per = lambda mark: np.diff(np.concatenate([[0], np.cumsum(mark)])[words.first])
    n_words = np.maximum(words.per_text, 1)
    you = np.isin(hashes, second_person) & _near(hits[0] | hits[1], owner)
    data = texts.data
    chars = lambda mark: np.diff(np.concatenate([[0], np.cumsum(mark)])[texts.offsets])
    letter = _LETTER[data]
    masked = np.zeros(len(data), bool)
    masked[1:-1] = _MASK[data[1:-1]] & letter[:-2] & letter[2:]
    letters, size = np.maximum(chars(letter), 1), np.maximum(np.diff(texts.offsets), 1)
    return np.stack([per(hits[0]) / n_words, per(hits[1]) / n_words, np.log1p(per(hits[0])), per(you) / n_words,
                     chars(_CAPITAL[data]) / letters, chars(_LOUD[data]) / size,
                     chars(~ALNUM[data] & (data > 32)) / size, chars(masked) / letters, np.log1p(size)], axis=1)


def _lexicons(rows: DataFrame) -> list[np.ndarray]:
    """Hashes of the words that tell toxic texts from others: the frequent ones, and the rest."""

    def words(batches):
        for batch in batches:
            for start, texts in blocks(batch["text"]):
                found = Texts.of(texts).words(ALNUM)
                pairs = np.unique(np.stack([found.text_of().astype(np.uint64), found.hashes(lower=True)]), axis=1)
                labels = batch["label"].slice(start, len(texts)).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), pa.array(
                    labels[pairs[0].astype(np.int64)])], ["word", "label"])

    total = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    share = lambda label, n: (F.count_if(F.col("label") == label) + 0.5) / F.lit(n + 1.0)
    odds = (rows.select("text", "label").mapInArrow(words, "word long, label double").groupBy("word")
            .agg(share(1, total[0]).alias("toxic"), share(0, total[1]).alias("other"), F.count("*").alias("n"))
            .filter(f"n >= 5 AND toxic >= {ODDS} * other"))
    first = odds.filter(F.col("toxic") >= COMMON).orderBy(F.desc(F.col("toxic") / F.col("other")), "word").limit(LEXICON)
    rest = odds.filter(F.col("toxic") < COMMON).orderBy(F.desc(F.col("toxic") / F.col("other")), "word").limit(LEXICON)
    return [np.array([r.word for r in x.select("word").collect()], np.int64).view(np.uint64) for x in (first, rest)]


@dataclass
class ToxicityModel:
    """Lexicons, trees and the calibration of their scores; without trees, every text scores ``constant``."""

    lexicons: list[np.ndarray]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0


def _with_features(docs: DataFrame, lexicons: list[np.ndarray]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicons)  # at most LEXICON words each
    you = Texts.of(pa.array(SECOND_PERSON)).words(ALNUM).hashes(lower=True)

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        table = np.concatenate([np.empty((0, 9)), *(dense_features(t, shared.value, you) for _, t in blocks(text))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * 9, pa.int32()), pa.array(table.ravel()))

    return docs.withColumn("_dense", array_to_vector(features("text")))


def train(rows: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample with ``text``, ``label`` (1: toxic, 0: not) and maybe ``weight``.

    Three quarters of the rows grow the trees, the others calibrate them. With one
    label only, every text gets that label as its score; without rows, 0.
    """
    ship_package(rows.sparkSession)
    weight = F.col("weight") if "weight" in rows.columns else F.lit(1.0).alias("weight")
    rows = stored(rows.select("text", "label", weight), "toxicity-rows")
    seen = sorted(r.label for r in rows.select("label").distinct().collect())
    if len(seen) < 2:
        return ToxicityModel([np.empty(0, np.uint64)] * 2, None, None, *seen)
    aside = F.pmod(F.xxhash64("text", F.lit("calibrate")), F.lit(4)) == 0
    lexicons = _lexicons(rows.filter(~aside))
    table = stored(_with_features(rows, lexicons).select("_dense", "label", "weight", aside.alias("aside")), "toxicity-features")
    trees = GBTClassifier(featuresCol="_dense", labelCol="label", predictionCol="_label", maxIter=12, maxDepth=3,
                          stepSize=0.3, seed=5, weightCol="weight").setProbabilityCol("_chance").setRawPredictionCol("_raw")
    trees = trees.fit(table.filter("NOT aside").coalesce(4))
    scored = trees.transform(table.filter("aside")).withColumn("_margin", vector_to_array("_chance")[1])
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_score",
                                     weightCol="weight").fit(scored)
    return ToxicityModel(lexicons, trees, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score``, the probability that a whole ``text`` is toxic. Null counts as empty.

    Rows and other columns stay.
    """
    ship_package(docs.sparkSession)
    if model.trees is None:
        return docs.withColumn("toxicity_score", F.lit(model.constant))
    scored = model.trees.transform(_with_features(docs, model.lexicons))
    scored = model.calibration.transform(scored.withColumn("_margin", vector_to_array("_chance")[1]))
    return (scored.withColumn("toxicity_score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_score"))))
            .drop("_dense", "_label", "_chance", "_raw", "_margin", "_score"))
