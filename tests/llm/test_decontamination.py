import random
import re

from candlewick.llm.decontamination import benchmark_hits


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, width):
    own = words(text)
    hit, names = [False] * len(own), set()
    for name, item in items:
        item = words(item)
        size = min(width, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hit[j:j + size] = [True] * size
                    names |= {str(name)} - {"None"}
    return len(own), sum(hit), sorted(names)


def test_hits_equal_a_comparison_of_all_windows(spark, documents, monkeypatch):
    draw = random.Random(1)
    make = lambda n: "".join(draw.choice(["a", "B", "Cé", "d9", "zz"]) + draw.choice([" ", ", ", ".\n"]) for _ in range(n))
    texts = [None, "", "..", *(make(draw.randint(1, 60)) for _ in range(60))]
    items = [(3, None), (4, "!"), (None, make(5)), *((10 + i, make(draw.randint(1, 9))) for i in range(12)), (10, make(7))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 30, 20):  # in one pass and in several
        monkeypatch.setattr("candlewick.llm.decontamination.PASS_CHARS", limit)
        found = {r.doc_id: r for r in benchmark_hits(documents(*enumerate(texts)), benchmark, width=4).collect()}
        for i, text in enumerate(texts):
            runs = found[i].hits.runs
            hit = sum(b - a for a, b in zip(runs[::2], runs[1::2], strict=True))
            assert (found[i].hits.n_words, hit, found[i].hits["items"]) == expected(text, items, 4)
        assert found[0].language == "own" and len(found) == len(texts)


def test_cut_spans_leave_the_rest(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = documents((1, "Before, it. One two - three FOUR! After."), (2, "clean  text"), (3, "one two three four"))
    found = benchmark_hits(docs, benchmark).selectExpr("doc_id", "coalesce(hits.rest, text) AS text").collect()
    assert {r.doc_id: r.text for r in found} == {1: "Before, it.\n! After.", 2: "clean  text", 3: ""}


def test_no_benchmark_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(documents((1, "a b")), none).first().hits.runs == []
    assert benchmark_hits(documents(), none).count() == 0
