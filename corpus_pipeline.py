"""Turn raw documents into a training corpus of token ids, in five stages.

Each stage gets what its predecessor kept and the folder of the source tables;
its result is written to Parquet and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import decontamination, language_id, near_duplicates, source_mix, token_store
from candlewick.llm.jobs import settled, shielded, stored
from candlewick.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without a letter go. Without labelled ones, all stay."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    own, back = shielded(docs, "text")
    return language_id.with_language(own, model).filter(
        F.col("language") != language_id.UNDETERMINED).select(*back)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every document without words."""
    own, back = shielded(docs, "doc_id", "text")
    own = stored(own.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    # Stored, its size is known: only if it is small is it sent to the texts instead of both being shuffled.
    gone = settled(lambda: near_duplicates.near_duplicates(own, row="_row").filter("NOT kept").select("_row"), "repeated")
    return own.join(gone, "_row", "left_anti").select(*back)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents; a document of which no word is left goes."""
    own, back = shielded(docs, "text", "n_chars")
    found = decontamination.benchmark_hits(own, read_table(spark, data_dir, "benchmark"))
    found = found.withColumn("_hit", F.size("hits.runs") > 0).withColumn("text", F.coalesce("hits.rest", "text"))
    hit = F.col("_hit")
    found = found.filter(~hit | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(hit, F.char_length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(*back)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source gives its share of the words."""
    return source_mix.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids; returns where each document stands in them, with its checksum."""
    path = token_store.write_tokens(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_store.with_checksum(token_store.read_tokens(spark, path))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
