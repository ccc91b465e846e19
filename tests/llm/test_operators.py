"""The other text operators against plain Python, exact round trips or held-out rows, with odd rows among them."""

import collections
import gzip
import hashlib
import math
import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from candlewick.llm import language_id, ngram_scoring, quality, source_mix, token_store, toxicity, web_archive
from candlewick.llm.digest_index import DigestIndex
from candlewick.llm.jobs import labelled

ODD = [None, "", " \n", "One two.", "one  TWO.", "don't, stop!", "é ÉÉ 12 <|endoftext|>x", "word " * 3000, "a　b"]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_read_back_as_whole_texts_encode(spark, documents, vocabulary, name):
    from tokenizers import Tokenizer

    path = os.path.join(vocabulary, name)
    docs = documents(*((i * 7 % 11, t) for i, t in enumerate(ODD)), (3, "same id"), (None, "no id"))
    tokens = token_store.read_tokens(spark, token_store.write_tokens(spark, docs, path, end_id=2))
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i))
    texts = collections.defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append([*Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids, 2])
    start = 0
    for r in rows:
        assert r.start == start and r.n_tokens == len(r["ids"]) and r["ids"] in texts[r.doc_id]
        start += len(r["ids"])
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in token_store.with_checksum(tokens).collect()}
    assert all(sums[r.doc_id, r.start] == zlib.crc32(struct.pack(f"<{len(r['ids'])}I", *r["ids"])) for r in rows)


def test_digest_index_continues(spark, documents, tmp_path):
    path = str(tmp_path / "index")
    first = DigestIndex(spark, path, buckets=4).add(documents(
        (5, "a b"), (2, "ab"), (9, " a b"), (1, "a  b"), (3, "c"), (3, "c"), (4, None), (6, "\n"), (None, "d")))
    rows = first.collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (1, 1, 4, True), (2, 1, 4, False), (3, 3, 2, False), (3, 3, 2, True), (4, 6, 2, False),
        (5, 1, 4, False), (6, 6, 2, True), (9, 1, 4, False)]
    assert {bytes(r.digest) for r in rows if r.doc_id == 5} == {hashlib.sha256(b"ab").digest()}
    again = DigestIndex(spark, path, buckets=4)
    repeated = again.add(documents((5, "a b"), (2, "ab"), (9, " a b"), (1, "a  b"), (3, "c"), (4, None), (6, "\n"))).collect()
    assert {r.doc_id for r in repeated if r.kept} == {1, 3, 6}
    later = again.add(documents((20, "a b"), (21, "new"))).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later) == [(20, 1, False), (21, 21, True)]
    assert again.rows().count() == 5
    assert DigestIndex(spark, str(tmp_path / "none")).add(documents()).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5</p>" * 40
    pages = [(1, "http://a/1", long), (4, "http://a/ 4", long), (2, None, long), (3, "http://b", "short"),
             (5, "http://c", "short"), (6, "x", None), (7, "y", ""), (4, "http://a/ 4", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("id", F.lit("own"))
    path = web_archive.write_archives(table, "2026-01-01T00:00:00Z", str(tmp_path / "warc"))
    captures = web_archive.read_captures(spark, path)
    rows = web_archive.page_captures(captures).collect()
    found = sorted((int(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows)
    sha = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    assert found == sorted((i, *(("revisit", "4") if i in (1, 2) else ("response", None)), len((h or "").encode()), sha(h))
                           for i, _, h in pages)
    assert {int(r.page_id): bytes(r.payload).decode() for r in rows if r.payload is not None} == {
        i: h or "" for i, _, h in pages if i not in (1, 2)}
    assert all(r.request and r.metadata for r in rows)
    raw = b"".join(gzip.open(f).read() for f in (tmp_path / "warc").glob("*.gz"))
    assert sum(fields["warc-type"] == "revisit" for fields, _ in web_archive.records(raw)) == 2


def test_mix_comes_near_its_targets(spark, documents):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(0, 40), None, draw.choice(["a", "b", "B", "tiny", None]) if i % 50 else "tiny")
            for i in range(3000)]
    rows = [r for r in rows if r[3] != "tiny" or r[0] % 50 == 0] + [(1, None, None, "empty")]
    docs = documents(*rows)
    found = source_mix.with_copies(docs).collect()
    sizes = collections.Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    goal = source_mix.targets(dict(sizes), lambda i: i % 3 + 1, 3)
    assert math.isclose(sum(goal.values()), sum(sizes.values())) and all(goal[s] <= 3 * sizes[s] for s in sizes)
    assert goal["tiny"] == 3 * sizes["tiny"]
    taken = collections.Counter()
    for r in found:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 3 and r.target == goal[r.source]
        taken[r.source] += r.copies * r.size
    assert len(found) == len(rows) and all(abs(taken[s] - goal[s]) <= 80 for s in sizes)
    mix = source_mix.mixed(docs.repartition(5))
    assert mix.columns == docs.columns
    assert collections.Counter(r.doc_id for r in mix.collect()) == collections.Counter(
        {r.doc_id: r.copies for r in found if r.copies})
    assert source_mix.with_copies(documents()).count() == 0


def test_languages_of_held_out_texts(documents):
    draw = random.Random(4)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=4)) for _ in range(20))
    rows = [(i, make("abcd" if i % 2 else "cdéf"), "x" if i % 2 else "y") for i in range(80)]
    model = language_id.train(documents(*rows[:60], (99, None, "x"), (98, "zz", None)))
    odd = [(200, None), (201, ""), (202, "12 !?"), (203, "abab")]
    found = {r.doc_id: r for r in language_id.with_language(documents(*rows[60:], *odd), model).collect()}
    assert all(found[i].language == lang for i, _, lang in rows[60:]) and found[203].language == "x"
    assert all((found[i].language, found[i].language_score) == ("und", 0) for i in (200, 201, 202))
    assert language_id.with_language(documents((1, "a")), language_id.train(documents())).first().language == "und"


def test_quality_and_toxicity_of_held_out_texts(documents):
    """The insults here are made up for the test."""
    draw = random.Random(6)
    words = [f"w{i}x" for i in range(300)]
    plain = lambda: " ".join(draw.choices(words, k=30))
    rows = [(i, plain() + (" you blorft snarg" if i % 2 else " you nice")) for i in range(160)]
    table = documents(*rows).withColumn("label", (F.col("doc_id") % 2).cast("double"))
    odd = documents(*rows[120:], (900, None), (901, ""))
    for module, column, add in ((quality, "quality_score", quality.with_quality),
                                (toxicity, "toxicity_score", toxicity.with_toxicity)):
        found = {r.doc_id: r[column] for r in add(odd, module.train(table.filter("doc_id < 120"))).collect()}
        assert all(0 <= s <= 1 for s in found.values()) and found[900] == found[901]
        assert sum((found[i] > 0.5) == (i % 2 == 1) for i, _ in rows[120:]) >= 36, column
        none = add(documents((1, "a")), module.train(table.filter("false"))).first()[column]
        assert 0 <= none <= 1


def test_scores_follow_the_share_of_all_labels(spark, documents):
    """One label in eight is 1, but half of the sample; texts that tell nothing must score near an eighth."""
    draw = random.Random(12)
    make = lambda: " ".join(draw.choices([f"w{i}" for i in range(40)], k=25))
    docs = documents(*((i, make()) for i in range(2400)))
    labels = spark.range(2400).selectExpr("id AS doc_id", "int(id % 8 = 0) AS label_")
    rows = labelled(spark, docs, labels, "label_", F.lit(True), rows=200).cache()
    sums = {r.label: (r.n, r.all) for r in rows.groupBy("label").agg(F.count("*").alias("n"), F.sum("weight").alias("all")).collect()}
    assert all(150 < n < 250 for n, _ in sums.values()) and 1600 < sums[0][1] < 2600 and 225 < sums[1][1] < 375
    new = documents(*((i, make()) for i in range(200)))
    for module, column, add in ((quality, "quality_score", quality.with_quality),
                                (toxicity, "toxicity_score", toxicity.with_toxicity)):
        scores = [r[column] for r in add(new, module.train(rows)).collect()]
        assert sorted(scores)[100] < 0.3, column


def test_language_model_scores(documents, monkeypatch):
    draw = random.Random(8)
    make = lambda n: " ".join(draw.choice(["the", "The", "of", "a", f"r{draw.randint(0, 60)}"]) for _ in range(n))
    train, test = [(i, make(30)) for i in range(60)] + [(60, None)], [(100, make(20)), (101, None), (102, "zz qq the"), (102, "zz")]
    words = lambda t: [*(t or "").lower().split(), "\n"]
    counts = collections.Counter(w for _, t in train for w in words(t))
    mass = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for common in (4_000_000, 100):  # all words at hand, and only the frequent ones
        monkeypatch.setattr(ngram_scoring, "COMMON", common)
        found = ngram_scoring.with_scores(documents(*test), ngram_scoring.train(documents(*train))).collect()
        expected = sorted((i, len(words(t)), sum(w in counts for w in words(t)),
                           round(sum(math.log10((counts[w] + 0.1) / mass) for w in words(t)), 6)) for i, t in test)
        assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
        assert all(r.score < 0 for r in found)


def test_rare_pairs_count_in_scores(documents, monkeypatch):
    """Also where few or no words are at hand, and with the pair filter in several parts and passes."""
    draw = random.Random(9)
    follows = {i: draw.sample(range(200), 2) for i in range(200)}

    def make(n):
        at, out = draw.randrange(200), []
        for _ in range(n):
            out.append(f"w{at}")
            at = draw.choice(follows[at])
        return " ".join(out)

    train, test = [(i, make(40)) for i in range(300)], [(1000 + i, make(30)) for i in range(20)] + [(2000, "w1 new w1"), (2001, None)]
    words = lambda t: [*(t or "").split(), "\n"]
    pairs = lambda t: list(zip(["\n", *words(t)], words(t), strict=False))
    one, two = (collections.Counter(x for _, t in train for x in of(t)) for of in (words, pairs))
    mass = sum(one.values()) + 0.1 * (len(one) + 1)
    prior = ngram_scoring.PRIOR
    exact = {i: sum(math.log10((two[a, b] + prior * (one[b] + 0.1) / mass) / (one[a] + prior)) for a, b in pairs(t))
             for i, t in test}
    for common, part, size in ((1, 4000, 1 << 20), (200, 4000, 1500), (4_000_000, 10**6, 1 << 20)):
        monkeypatch.setattr(ngram_scoring, "COMMON", common)
        monkeypatch.setattr(ngram_scoring, "PART_TOKENS", part)
        monkeypatch.setattr(ngram_scoring, "PASS_BYTES", size)
        found = ngram_scoring.with_scores(documents(*test), ngram_scoring.train(documents(*train))).collect()
        assert all(abs(r.score - exact[r.doc_id]) <= 0.06 * r.n_tokens for r in found) and len(found) == len(test)
        assert all(r.score > r.base_score + 5 for r in found if r.doc_id < 2000)


def test_filter_finds_every_level():
    import numpy as np

    keys, levels = np.arange(1, 20001, dtype=np.uint64) * np.uint64(977), np.arange(20000) % 7 + 1
    filter_ = ngram_scoring.Filter(keys, levels)
    found = filter_.levels(keys)
    assert (found >= levels).all() and (found == levels).mean() > 0.95
    assert (filter_.levels(keys + np.uint64(1)) == 0).mean() > 0.95
