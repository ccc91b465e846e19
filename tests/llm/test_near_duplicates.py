import random

import numpy as np

from candlewick.llm.components import components
from candlewick.llm.near_duplicates import layout, near_duplicates, signatures
from corpus_pipeline import drop_near_duplicates


def reachable(nodes, links):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text, size=5):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(5, 5), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = sorted({n for a, b in links for n in (a, b)})
    assert found == reachable(nodes, links)


def test_groups_equal_a_comparison_of_all_pairs(documents):
    draw = random.Random(5)
    texts = [None, "", "  \n", "two words", "Two  WORDS", "two words more"]
    for _ in range(12):  # groups of copies, each with some words changed
        first = [str(draw.randint(0, 10**6)) for _ in range(draw.randint(5, 120))]
        for _ in range(draw.randint(1, 9)):
            copy = list(first)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy))
    docs = documents(*((i * 3 + 1, t) for i, t in enumerate(texts)))
    sets = {i * 3 + 1: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = reachable(sorted(sets), links)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)


def test_a_crowd_that_no_single_hub_links(documents):
    """Copies of one text whose smallest hub is far from most others still form one group."""
    base = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(60):
        copy = list(base)
        for j in range(8):
            copy[(i * 37 + j * 50) % 400] = f"n{i}-{j}"
        texts.append(" ".join(copy))
    docs = documents((1000, " ".join(base)), *enumerate(texts))
    sets = {**{i: shingles(t) for i, t in enumerate(texts)}, 1000: shingles(" ".join(base))}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == reachable(sorted(sets), links)


def test_repeated_rows_null_ids_and_no_rows(documents):
    rows = near_duplicates(documents((1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None))).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (0, 1, False), (1, 1, False), (1, 1, True)]
    assert near_duplicates(documents()).count() == 0


def test_sets_at_the_limit_share_a_band():
    random_ = np.random.default_rng(3)
    for percent in (70, 80, 85, 95):
        bands, rows = layout(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 4e-5 and bands * rows <= 256
        missed = 0
        for _ in range(20):
            values = random_.integers(0, 1 << 63, (100, 4000), np.uint64) * np.uint64(2)
            few = 4000 * percent // 100  # one set holds the other
            one, two = (signatures(np.sort(v, axis=1).ravel(), np.arange(101) * v.shape[1]) for v in (values, values[:, :few]))
            same = (one == two)[:, :bands * rows].reshape(-1, bands, rows).all(axis=2).any(axis=1)
            missed += int((~same).sum())
        assert missed <= 1
    assert layout(85) == (32, 8)


def test_one_row_of_each_group_stays(spark, documents):
    """Also if a table was landed twice, near copies share an id, or no row of a group has one."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "a b c"), (2, "A b c"), (3, long), (3, long + " end"), (None, "x y"), (None, "X y"), (4, None), (5, "alone")]
    left = drop_near_duplicates(spark, documents(*rows, *rows), "")
    assert left.columns == documents().columns
    assert sorted((r.doc_id or 0, (r.text or "")[:2].lower()) for r in left.collect()) == [
        (0, "x "), (1, "a "), (3, "w0"), (4, ""), (4, ""), (5, "al")]
