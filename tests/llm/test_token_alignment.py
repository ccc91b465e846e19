"""Token alignment against a comparison of all token ends, on texts made up for the tests."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from candlewick.llm.token_alignment import lockstep, with_alignment

ODD = ["", None, " ", "  ", "a", "a ", "a  ", "a\n ", "a  b", "é  b", " <s></s> <|endoftext|> <0x0A>", "漢字 𐍈x\n\n\ta",
       "▁▁a", "x ▁ y", " " * 1000 + "the", " " * 47, "a" * 500, "don't  stop I'll ", "é" * 300, "x " * 400, "a b"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def compared(texts, files):
    """The expected columns by comparing the ends of all tokens of each whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    counts, docs = collections.Counter(), []
    for text in texts:
        docs.append(None)
        if not text or "▁" in text:  # the second tokenizer takes this letter for a space
            continue
        left, right = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        # A token's end in bytes: the letters of a byte-level vocabulary stand for one byte each.
        ends_a = np.cumsum([len(a.id_to_token(i)) for i in left.ids]).tolist()
        ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in right]).tolist()
        assert decoders.ByteLevel().decode([a.id_to_token(i) for i in left.ids]) == " " + text
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, left.ids[i:k])) + "|" + ",".join(map(str, right[j:m])))
            links.append((left.ids[k - 1], right[m - 1]))
            i, j = k, m
        counts.update(links)
        docs[-1] = len(left.ids), len(right), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    most = collections.Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (
        d[0], d[1], len(d[2]), len(d[2]), sum(counts[x] == most[x[1]] for x in d[2]), sum(counts[x] for x in d[2]), d[3])
        for d in docs]


def test_equals_comparing_all_ends(spark, files):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choices("  theinraosPFG\n0123é漢.'　  ", k=draw.randint(0, 90))) for _ in range(800)]
    texts += texts[30:60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS n_a")
    found = with_alignment(docs, *files).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == compared(texts, files)


def test_a_long_text_in_portions(spark, files):
    text = "Prices rose again, she said. " * 40_000
    docs = spark.createDataFrame([(1, text), (1, "rose"), (None, "rose")], "doc_id long, text string")
    found = sorted(with_alignment(docs, *files).collect(), key=lambda r: -r.n_a)
    words = text.encode().count(b" ")
    assert found[0].n_a >= words and found[0].n_groups >= words - 1
    assert [r.doc_id for r in found].count(None) == 1


def test_no_rows(spark, files):
    assert with_alignment(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_lanes_move_on_their_own():
    left, right = np.array([1, 3, 5, 7, 9]), np.array([2, 3, 5, 6, 8, 9])
    links = lockstep(left, np.array([0, 3, 5]), right, np.array([0, 3, 6]))
    assert links.T.tolist() == [[1, 1], [2, 2], [4, 5]]
