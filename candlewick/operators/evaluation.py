"""Scoring stored predictions against the realised next move.

The realised class of a point needs the asset's next priced point. That is a
one-row lookahead, computed over position blocks so the busiest asset is
spread over many tasks. The class metrics themselves come from a confusion
table of at most nine cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.indicators import direction
from candlewick.functions.series import DEFAULT_BLOCK_ROWS, blocked, own_rows

MOVE_THRESHOLD = 0.005


def realised_moves(wide: DataFrame, threshold: float = MOVE_THRESHOLD,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Pivoted points with a price, each with the class of the move to the next priced point."""
    priced = wide.filter(F.col("price").isNotNull())
    frame, w = blocked(priced, ["crypto_id"], ["point_time"], before=0, after=1, block_rows=block_rows)
    nxt = F.lead("price", 1).over(w)
    out = own_rows(frame.withColumn("_r", F.try_divide(nxt, F.col("price")) - 1.0))
    return out.withColumn("realised", direction(F.col("_r"), threshold)).drop("_r")


def daily_returns(wide: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """What following each model's stored predictions would have earned, by ``model_variant`` and ``day``.

    A predicted point holds a position to its asset's next priced point and earns its class times the
    relative move; points without a price, or with price 0, open none. Returns are added up, and ``drawdown`` is how far
    the sum lies below its highest value so far, at least 0.
    """
    frame, w = blocked(wide.filter(F.col("price").isNotNull()), ["crypto_id"], ["point_time"], before=0, after=1,
                       block_rows=block_rows)
    move = F.try_divide(F.lead("price", 1).over(w), F.col("price")) - 1.0
    held = own_rows(frame.withColumn("_earned", F.col("prediction") * move)).filter(
        F.col("_earned").isNotNull() & F.col("model_variant").isNotNull())
    days = held.groupBy("model_variant", F.to_date("point_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_positions"), F.sum("_earned").alias("day_return"))
    so_far = Window.partitionBy("model_variant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("cumulative_return", F.sum("day_return").over(so_far))
    peak = F.greatest(F.lit(0.0), F.max("cumulative_return").over(so_far))
    return days.withColumn("drawdown", peak - F.col("cumulative_return"))


def scored_points(moves: DataFrame) -> DataFrame:
    """Scored points: (actual, predicted, model_variant); ``actual`` is NULL without a realised move."""
    return (moves.filter(F.col("prediction").isNotNull())
            .select(F.col("realised").cast("int").alias("actual"),
                    F.col("prediction").cast("int").alias("predicted"), "model_variant"))


def scored_pairs(moves: DataFrame) -> DataFrame:
    """Scored points that have a realised class."""
    return scored_points(moves).filter(F.col("actual").isNotNull())


def per_class(pairs: DataFrame) -> DataFrame:
    """Per class over realised and predicted values: correct, predicted and realised counts."""
    cells = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    as_actual = cells.select(F.col("actual").alias("cls"), F.col("n").alias("real"), F.lit(0).cast("long").alias("pred"),
                             F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"))
    as_pred = cells.select(F.col("predicted").alias("cls"), F.lit(0).cast("long").alias("real"),
                           F.col("n").alias("pred"), F.lit(0).cast("long").alias("tp"))
    c = (as_actual.unionByName(as_pred).groupBy("cls")
         .agg(F.sum("real").alias("real"), F.sum("pred").alias("pred"), F.sum("tp").alias("tp")))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("real")), F.lit(0.0))
    c = c.withColumns({"precision": precision, "recall": recall})
    f1 = F.coalesce(F.try_divide(F.col("precision") * F.col("recall") * 2.0, F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return c.withColumn("f1", f1)


def classification_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1, with the pair count."""
    c = per_class(pairs)
    return c.agg(
        F.try_divide(F.sum("tp"), F.sum("real")).alias("accuracy"),
        F.try_divide(F.sum(F.col("precision") * F.col("real")), F.sum("real")).alias("precision_weighted"),
        F.try_divide(F.sum(F.col("recall") * F.col("real")), F.sum("real")).alias("recall_weighted"),
        F.try_divide(F.sum(F.col("f1") * F.col("real")), F.sum("real")).alias("f1_weighted"),
        F.sum("real").cast("long").alias("n"))


def class_report(pairs: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows."""
    c = per_class(pairs)
    classes = c.select(F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
                       F.col("real").cast("long").alias("support"))
    total = F.sum("real")
    summary = c.agg(
        F.try_divide(F.sum("tp"), total).alias("acc"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("real")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("real")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("real")), total).alias("wf"),
        total.cast("long").alias("support"))
    rows = F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1")))
    means = summary.select(F.explode(rows).alias("r"), "support").select("r.*", "support")
    return classes.unionByName(means)


def variant_accuracy(points: DataFrame) -> DataFrame:
    """Per model variant: scored points with a realised move, correct ones, accuracy, and the promotion flag."""
    per = (points.filter(F.col("model_variant").isNotNull()).groupBy("model_variant")
           .agg(F.count("actual").alias("n_scored"),
                F.count_if(F.col("actual") == F.col("predicted")).alias("n_correct")))
    per = per.withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n_scored")))

    def acc_of(v: str):
        return per.agg(F.max(F.when((F.col("model_variant") == v) & (F.col("n_scored") > 0),
                                    F.col("accuracy")))).scalar()

    champ, chall = acc_of("champion"), acc_of("challenger")
    promote = F.coalesce(chall > champ, F.lit(False))
    return per.select("model_variant", "n_scored", "n_correct", "accuracy", promote.alias("promote"))
