import random
import re

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm.texts import ALNUM, LOWER, SPACED, Texts, blocks

ODD = [None, "", " ", "a", "Ab  cD\n", "x" * 300_000, "é É ü", "..a..b.", "\ta\tb", "end "]


@pytest.mark.parametrize(("inside", "pattern"), [
    (SPACED, r"[^\x20\x09-\x0D]+"), (ALNUM, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")])
def test_words_equal_a_regular_expression(inside, pattern):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice("aB9é .,\n") for _ in range(draw.randint(0, 30))) for _ in range(300)]
    for _, part in blocks(pa.array(texts, pa.string()).slice(1), limit=50):
        block = Texts.of(part)
        words = block.words(inside)
        found = [bytes(block.data[a:b]).decode() for a, b in zip(words.starts, words.ends, strict=True)]
        expected = [re.findall(pattern, t or "") for t in part.to_pylist()]
        assert found == sum(expected, [])
        assert words.per_text.tolist() == [len(e) for e in expected]


def test_hashes_depend_on_the_word_alone():
    words = Texts.of(pa.array(["one two " + "y" * 200_000, "Two", "z one"])).words(SPACED)
    one, two, long, upper, z, again = words.hashes()
    assert one == again and len({one, two, long, upper, z}) == 5
    assert words.hashes(lower=True)[3] == two
    assert (LOWER[np.frombuffer(b"AZ[z", np.uint8)] == np.frombuffer(b"az[z", np.uint8)).all()


def test_blocks_cover_all_rows_once():
    texts = pa.array(["a" * n for n in (5, 0, 100, 3, 3, 3, 0)] + [None])
    parts = list(blocks(texts, limit=8))
    assert [t for _, p in parts for t in p.to_pylist()] == texts.to_pylist()
    assert [start for start, _ in parts] == np.cumsum([0, *(len(p) for _, p in parts)])[:-1].tolist()
