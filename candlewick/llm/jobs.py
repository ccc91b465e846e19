"""Small Spark helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import run_folder


#: For each `settled` that is under way, the folders of the tables that were stored in it.
_passing: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so that no later job repeats its work."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    if _passing:
        _passing[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Like `stored` for what ``make`` returns; the tables that were stored on the way to it are removed."""
    passing: list[str] = []
    _passing.append(passing)
    try:
        result = make()
    finally:
        _passing.pop()
    result = stored(result, name)
    context = result.sparkSession.sparkContext
    for folder in passing:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def shielded(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the ``used`` ones renamed, so that an operator can't replace them.

    Also returns the selection that gives them their names back.
    """
    names = [c if c in used else f"_own_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)]


def text_key(column: str) -> Column:
    """Unsigned crc32 of a column as text; null counts as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def about(df: DataFrame, rows: int, *per: str, weight: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` for each value of ``per`` (few values), chosen by the hash of ``doc_id``.

    All rows stay where a value has no more than that. Reruns choose the same ones.
    A column named by ``weight`` gets how many rows of ``df`` each one stands for.
    """
    share = {tuple(r[:-1]): rows / r[-1] for r in df.groupBy(*per).agg(F.count("*")).collect()}
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    keep, stands_for = F.lit(False), F.lit(1.0)
    for values, rate in share.items():
        same = F.lit(True)
        for name, value in zip(per, values, strict=True):
            same = same & F.col(name).eqNullSafe(F.lit(value))
        keep = keep | (same & (draw < rate))
        stands_for = F.when(same, F.lit(max(1.0, 1 / rate))).otherwise(stands_for)
    return df.filter(keep).withColumns({weight: stands_for} if weight else {})


def labelled(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, fold: Column, rows: int) -> DataFrame:
    """Texts with their 0/1 ``label``: about ``rows`` of each value, from rows of ``labels`` for which ``fold`` holds.

    The labels are thinned out before the join, so only their texts move. A
    doc_id that carries both values teaches nothing and is left out. ``weight`` is how
    many labels of its value each row stands for, as the sample has another mix of them.
    """
    one = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & fold)
           .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
           .filter("label = _other").drop("_other"))
    chosen = about(one, rows, "label", weight="weight")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("double"), "weight")
