"""The corpus stages on a few documents made up for the tests."""

import os

import pytest

import corpus_pipeline
from candlewick.llm.jobs import settled, stored

WORDS = "the of and a river bank opened new market today while prices for copper fell by half again in spring".split()


def text(k, n=40):
    """Plain words in an order of their own."""
    return " ".join(WORDS[(i * (k + 3) + i // 7 * k) % len(WORDS)] + str(i * k % 11) for i in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    passage = " ".join(f"item{i}" for i in range(13))
    docs = [(i, text(i), "en", "ab"[i % 2], 1) for i in range(12)]
    docs += [(20, text(3), "en", "a", 1), (20, text(3), "en", "a", 1), (21, text(4) + " end", None, "b", 1)]
    docs += [(30, f"{text(50)} {passage} {text(51)}", "en", "a", 1), (31, passage, "en", "a", 1), (32, "123 456", "en", "a", 1),
             (33, None, "en", None, 1), (34, "", None, "b", 1)]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", [("q1", passage), ("q2", None)], "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_works_on_what_is_left(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        left[name] = sorted(r.doc_id for r in docs.collect())
        if name == "decontamination":
            cut = {r.doc_id: r for r in docs.collect()}[30]
            assert "item" not in cut.text and cut.text.startswith(text(50)) and cut.n_chars == len(cut.text)
    clean = list(range(12))
    assert left["language"] == [*clean, 20, 20, 21, 30, 31]      # no letters, no language
    assert left["near_duplicates"] == [*clean, 30, 31]           # repeated rows and near copies go
    assert left["decontamination"] == [*clean, 30]               # nothing is left of the passage alone
    assert set(left["source_mix"]) <= set(left["decontamination"]) and left["source_mix"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_the_whole_run_ends_in_tokens(spark, folder):
    rows = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r.start)
    assert rows and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_tables_on_the_way_are_removed(spark):
    made = []

    def make():
        made.append(stored(spark.range(5), "first"))
        return made[0].filter("id > 2")

    assert sorted(r.id for r in settled(make, "second").collect()) == [3, 4]
    assert not any(os.path.exists(f.removeprefix("file:")) for f in made[0].inputFiles())
