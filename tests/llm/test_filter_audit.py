"""Filter interactions against filters applied one after the other, on documents made up for the test."""

import random
import re
from fractions import Fraction
from itertools import permutations

from candlewick.llm.filter_audit import fair_shares, filter_steps

LABELS = "doc_id long, quality int, toxic int"


def one_after_the_other(docs, labels):
    """The expected rows by applying all filters to lists, in all orders."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, labels.get(doc_id, (0, 0))))
    out = {}
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[0] for r in rows) - len(gone), sum(r[0] == {name} for r in rows),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)]
        for key, row in out.items():
            if key[0] == part:
                row.append(total[key[1][key[2] - 1]])
    return out


def test_every_order_equals_filters_applied_in_turn(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    docs = [(1, None, None), (2, "", "en"), (3, "", None), (3, "", None), (None, "", "en"), (None, "x #", "de")]
    for i in range(10, 150):
        text = " ".join(draw.choices(words[:draw.choice([40, 900])], k=draw.choice([20, 199, 200, 260])))
        text += draw.choice(["", " A|B", " QUITE LOUD WORDS AND MANY OF THEM SO THAT IT COUNTS INDEED", "\t$"])
        docs += [(i, text, draw.choice(["en", "de", None]))]
        docs += [(1000 * k + i, text, draw.choice(["en", "de"])) for k in range(1, draw.choice([1, 1, 1, 5]))]
    labels = [(i, draw.randint(0, 1), draw.randint(0, 1)) for i in range(10, 4000, 3)] + [(13, 1, 1), (13, 0, None), (None, 1, 1)]
    marks = {}
    for doc_id, *values in labels:
        if doc_id is not None:
            marks[doc_id] = [max(a, b or 0) for a, b in zip(marks.get(doc_id, (0, 0)), values)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "7 AS failed", "'x' AS part")
    found = filter_steps(table, spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == one_after_the_other(docs, marks)
    assert len(found) == 3 * 600


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_steps(empty, spark.createDataFrame([], LABELS)).collect() == []


def test_shares_are_means_over_all_orders():
    draw = random.Random(9)
    removed = [0] + [draw.randint(0, 10**9) for _ in range(31)]
    expected = [Fraction(0)] * 5
    for order in permutations(range(5)):
        before = 0
        for i in order:
            expected[i] += Fraction(removed[before | 1 << i] - removed[before], 120)
            before |= 1 << i
    assert fair_shares(removed) == expected
