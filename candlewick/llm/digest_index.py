"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.jobs import stored

SCHEMA = "digest binary, keep_id {id}, n_points long"


def normalised(text: Column) -> Column:
    """A text without space, tab, line feed, vertical tab, form feed and carriage return; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in " \t\n\v\f\r":
        text = F.replace(text, F.lit(space))
    return text


class DigestIndex:
    """A Parquet table with one row per different text, bucketed and sorted by its digest.

    ``digest`` is the SHA-256 of the normalised text, ``keep_id`` the document that
    stands for it and ``n_points`` that one's length. Opening the same ``path``
    again, in this session or a later one, continues the index; ``buckets`` and
    ``id_type`` must stay the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} ({SCHEMA.format(id=id_type)}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the texts that the index lacks, and say for every document whether it stays.

        Texts are equal when they are after dropping all ASCII white space; null
        counts as empty. Of equal texts that are new, the row with most code points,
        then the smallest ``doc_id`` (null last) stays. Of texts that the index has, only the document that
        stands for them there does, so adding the same rows again, as after a lost job, gives the same answer.
        Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the document
        that stands for its text), ``group_size`` (rows of ``docs`` with that text),
        ``kept`` and ``digest``. Of identical rows one is kept. Other columns are not read.
        """
        text = normalised(F.col("text"))
        rows = stored(docs.select(
            "doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_points"),
            F.monotonically_increasing_id().alias("row")), "digests")
        order = F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
        groups = rows.groupBy("digest").agg(
            F.min_by(F.struct("doc_id", "n_points", "row"), order).alias("best"), F.count("*").alias("group_size"))
        groups = stored(groups, "digest-groups")
        new = stored(groups.join(self.rows().hint("merge"), "digest", "left_anti").select(
            "digest", F.col("best.doc_id").alias("keep_id"), F.col("best.n_points").alias("n_points"),
            F.col("best.row").alias("row")), "digests-new")
        known = groups.join(self.rows().hint("merge").select("digest", "keep_id"), "digest").select(
            "digest", "keep_id", F.when(F.col("best.doc_id") == F.col("keep_id"), F.col("best.row")).alias("row"), "group_size")
        first = groups.select("digest", "group_size").join(new, "digest").select("digest", "keep_id", "row", "group_size")
        decided = stored(known.unionAll(first), "digests-decided")
        (new.select("digest", "keep_id", "n_points").repartition(self.buckets, "digest").write.format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.table))
        return rows.join(decided.withColumnRenamed("row", "keep_row"), "digest").select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            "digest")
