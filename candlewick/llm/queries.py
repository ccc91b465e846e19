"""The text operators, each applied to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (
    decontamination,
    filter_audit,
    language_id,
    near_duplicates,
    ngram_scoring,
    quality,
    source_mix,
    token_alignment,
    token_counts,
    token_store,
    toxicity,
    web_archive,
)
from candlewick.llm.digest_index import DigestIndex
from candlewick.llm.jobs import labelled, text_key
from candlewick.session import run_folder
from candlewick.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def token_offsets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids begin in the written corpus, how many there are, and their checksum."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = token_store.write_tokens(spark, _docs(spark, data_dir), vocabulary, end_id=2)
    return token_store.with_checksum(token_store.read_tokens(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs, held_out = _docs(spark, data_dir), text_key("doc_id") % 3 == 1
    rows = labelled(spark, docs, read_table(spark, data_dir, "labels"), "toxic", ~held_out, rows=3000)
    scored = toxicity.with_toxicity(docs, toxicity.train(rows)).withColumnRenamed("toxicity_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Pages written to WARC archives and read back, with the page that each revisit refers to."""
    path = web_archive.write_archives(read_table(spark, data_dir, "pages"), date)
    found = web_archive.page_captures(web_archive.read_captures(spark, path))
    return found.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 by turns."""
    mix = source_mix.with_copies(_docs(spark, data_dir, "source"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs, held_out = _docs(spark, data_dir, "lang"), text_key("doc_id") % 4 == 2
    found = language_id.with_language(docs, language_id.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts and which of them stays, by a new digest index."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    return index.add(_docs(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, held_out = _docs(spark, data_dir), text_key("doc_id") % 5 == 0
    rows = labelled(spark, docs, read_table(spark, data_dir, "labels"), "quality", ~held_out, rows=2500)
    scored = quality.with_quality(docs, quality.train(rows)).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from nine tenths of them."""
    held_out = text_key("doc_id") % 10 == 0
    docs = _docs(spark, data_dir)
    model = ngram_scoring.train(docs.filter(~held_out))
    return ngram_scoring.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a similarity of 0.85 or more."""
    found = near_duplicates.near_duplicates(_docs(spark, data_dir), size=5, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and in which items."""
    found = decontamination.benchmark_hits(_docs(spark, data_dir), read_table(spark, data_dir, "benchmark"), width=10)
    hit = F.aggregate("hits.runs", F.lit(0).cast("long"), lambda total, at: at - total)
    return found.select("doc_id", F.col("hits.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "hits.items").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits.runs") > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit`` holds."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.with_token_counts(_docs(spark, data_dir), model).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language in every order, and each filter's fair share."""
    return filter_audit.filter_steps(_docs(spark, data_dir, "lang"), read_table(spark, data_dir, "labels"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of a byte-level and a SentencePiece tokenizer end together in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.with_alignment(_docs(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                                          os.path.join(folder, "piece_bpe_32k.model"))
