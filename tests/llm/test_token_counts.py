"""Token counts against the tokenizer library, on texts made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm.texts import portions
from candlewick.llm.token_counts import PieceVocabulary, with_token_counts

ODD = ["", None, " ", "  ", "a", "a ", "<s></s> <0x0A><unk>", "漢字 𐍈x\n\n\ta", "▁▁a", " " * 1000 + "the", " " * 47,
       "a" * 5000, "ab" * 3000, "the" * 500, "\x01", "don't  stop", "é" * 300, "word " * 5000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    with open(model_file, "rb") as file:
        return PieceVocabulary(file.read())


def counts(vocabulary, texts, limit):
    found = np.zeros(len(texts), int)
    for rows, portion in portions(pa.array(texts, pa.string()), limit):
        np.add.at(found, rows, vocabulary.count(portion))
    return found.tolist()


@pytest.mark.parametrize("limit", [64, 1 << 19])
def test_odd_texts_count_like_the_library(vocabulary, library, limit):
    assert counts(vocabulary, ODD, limit) == [len(library.encode(t or "")) for t in ODD]


@pytest.mark.parametrize("letters", ["  theinraosPFG\n0123▁é漢.", "  thein", "abcdefghijklmnop+/XYZ0189"])
def test_random_texts_count_like_the_library(vocabulary, library, letters):
    draw = random.Random(letters)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 200))) for _ in range(3000)]
    assert counts(vocabulary, texts, 1000) == [len(library.encode(t)) for t in texts]


def test_rows_and_own_columns_stay(spark, documents, model_file, library):
    docs = documents((1, "Two words"), (1, "Two words"), (None, "é"), (2, None), (3, "")).withColumnRenamed(
        "language", "n_bytes")
    found = with_token_counts(docs, model_file)
    n, one = len(library.encode("Two words")), len(library.encode("é"))
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.size) for r in found.collect()) == [
        (0, 2, one, 7), (1, 9, n, 7), (1, 9, n, 7), (2, 0, 0, 7), (3, 0, 0, 7)]
    assert with_token_counts(docs.limit(0), model_file).count() == 0
