"""Direction classifiers: split, scaling, class weights, training and scoring.

A model bundle is one saved ``PipelineModel`` (scaler and classifier)
plus a one-row metadata table with the profile, feature order, parameters and
metrics, so champion and challenger are each self-contained.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlewick.operators.forest import fit_forest
from candlewick.operators.monitoring import direction_label_name
from candlewick.schemas import MODEL_INPUTS

SEED = 42
ROWS_PER_TRAINING_PARTITION = 100_000
#: Each boosted tree gets the counts of all its nodes from every partition, 22 MB, so these hold more rows.
ROWS_PER_BOOSTING_PARTITION = 1_000_000
SMALL_TRAINING_PARTITIONS = 8
MIN_ROWS_PER_TRAINING_TASK = 1_000


def placed_for_training(train: DataFrame, inputs: list[str], most: int = ROWS_PER_TRAINING_PARTITION) -> DataFrame:
    """``train`` partitioned and ordered by its values alone, with about ``most`` rows in a partition.

    Trees draw their samples per partition, so a layout that followed the
    cluster's cores or an earlier step's partitions would give other trees
    elsewhere. One job runs per tree level, so tiny inputs use few tasks.
    """
    n_rows = train.count()
    parts = max(1, min(SMALL_TRAINING_PARTITIONS, math.ceil(n_rows / MIN_ROWS_PER_TRAINING_TASK)),
                math.ceil(n_rows / most))
    return train.repartition(parts, *inputs, "target").sortWithinPartitions(*inputs, "target")


CLASSES = [-1, 0, 1]
#: Column in which a boosted model says which classes it was trained on.
SEEN = "_seen_classes"

# Forest settings of the direction model.
FOREST = {"numTrees": 200, "maxDepth": 15, "minInstancesPerNode": 5, "featureSubsetStrategy": "sqrt"}
# Boosting settings of the alternative model.
BOOSTED = {"maxIter": 100, "maxDepth": 10, "stepSize": 0.1}


def test_share(n_rows: int) -> float:
    """Hold-out share: 0.2, or 0.15 for fewer than 100 rows."""
    return 0.15 if n_rows < 100 else 0.2


def class_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Test rows per class: ceil(share·N) in total, each within 1 of share·n, both sides non-empty."""
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    exact = {c: share * k for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[: total - sum(quota.values())]:
        quota[c] += 1
    for c, k in counts.items():
        if k >= 2 and quota[c] == 0:
            donor = max((d for d in counts if quota[d] > exact[d] and quota[d] > 1), key=lambda d: quota[d], default=None)
            quota[c] = 1
            if donor is not None:
                quota[donor] -= 1
    return quota


def stratified_split(rows: DataFrame, keys: list[str], label: str = "target", seed: int = SEED,
                     share: float | None = None) -> DataFrame:
    """Add ``is_test``: per class, the rows with the smallest seeded hash up to the class quota.

    Only class counts reach the driver. Rows are ranked inside (class, hash
    bucket) groups of 65,536 buckets, so even a huge class is spread over
    many tasks; a small table of bucket sizes finds each class's cut.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = test_share(sum(counts.values())) if share is None else share
    quotas = class_quotas(counts, share)
    spark = rows.sparkSession
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = rows.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 48))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    q = spark.createDataFrame([(int(c), int(v)) for c, v in quotas.items()], f"{label} int, _quota long")
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (sizes.join(F.broadcast(q), label)
            .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .filter((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_n") >= F.col("_quota")))
            .select(label, F.col("_b").alias("_cut"), (F.col("_quota") - F.col("_before")).alias("_need")))
    in_bucket = Window.partitionBy(label, "_b").orderBy("_h", *keys)
    ranked = hashed.withColumn("_rank", F.row_number().over(in_bucket)).join(F.broadcast(cuts), label, "left")
    is_test = F.coalesce((F.col("_b") < F.col("_cut"))
                         | ((F.col("_b") == F.col("_cut")) & (F.col("_rank") <= F.col("_need"))), F.lit(False))
    return ranked.withColumn("is_test", is_test).drop("_h", "_b", "_rank", "_cut", "_need")


def scaler_stats(rows: DataFrame, inputs: list[str] = MODEL_INPUTS) -> list[tuple[str, float, float]]:
    """Mean and population deviation of every input over ``rows`` (one aggregate pass)."""
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(inputs)]
    aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(inputs)]
    r = rows.agg(*aggs).first()
    return [(c, r[f"m{i}"], r[f"s{i}"]) for i, c in enumerate(inputs)]


def scaler_table(rows: DataFrame, inputs: list[str] = MODEL_INPUTS) -> DataFrame:
    """Scaler parameters as rows: position, feature, mean, stddev."""
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(inputs)]
    aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(inputs)]
    one = rows.agg(*aggs)
    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                               F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"))
                      for i, c in enumerate(inputs)])
    return one.select(F.explode(items).alias("r")).select("r.*")


def scaler_stage(stats: list[tuple[str, float, float]]) -> SQLTransformer:
    """A fitted z-score transform (constant columns map to 0) as a saveable pipeline stage."""
    parts = []
    for c, m, s in stats:
        m = 0.0 if m is None else m
        expr = "0D" if not s else f"(`{c}` - ({m!r})) / ({s!r})"
        parts.append(f"CAST({expr} AS DOUBLE) AS `{c}__z`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def class_weights(rows: DataFrame, label: str = "target") -> DataFrame:
    """Balanced weights ``N / (k·n_class)`` per present class."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    n_total = counts.agg(F.sum("n")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "n", (n_total / (k * F.col("n"))).alias("weight"))


def fit_direction_model(train: DataFrame, kind: str = "forest", params: dict | None = None,
                        inputs: list[str] = MODEL_INPUTS, weighted: bool | None = None) -> PipelineModel:
    """Fit scaler and classifier on training rows with ``target``."""
    if kind not in ("forest", "boosted"):
        raise ValueError(f"unknown model kind {kind!r}")
    weighted = (kind == "forest") if weighted is None else weighted
    scaler = scaler_stage(scaler_stats(train, inputs))
    scaled = [f"{c}__z" for c in inputs]
    data = placed_for_training(train, inputs, ROWS_PER_TRAINING_PARTITION if kind == "forest" else ROWS_PER_BOOSTING_PARTITION)
    if kind == "forest":
        settings = {**FOREST, **(params or {})}
        if settings["featureSubsetStrategy"] != "sqrt":
            raise ValueError("forests choose among the root of the number of inputs: featureSubsetStrategy must be 'sqrt'")
        weights = {r["target"]: r["weight"] for r in class_weights(train).collect()} if weighted else {}
        forest = fit_forest(scaler.transform(data), scaled, weights, settings["numTrees"], settings["maxDepth"],
                            settings["minInstancesPerNode"], SEED)
        return PipelineModel([scaler, forest])
    data = data.withColumn("label", (F.col("target") + 1).cast("double"))
    # Finding a row's node again costs less than storing the nodes of all rows at every level of each tree.
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=SEED, cacheNodeIds=False,
                        **(BOOSTED if params is None else params))
    if weighted:
        data = data.join(F.broadcast(class_weights(train).select("target", "weight")), "target")
        gbt.setWeightCol("weight")
    # The three one-vs-rest fits are independent; run them side by side.
    each = OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", parallelism=len(CLASSES))
    seen = {r["target"] for r in train.select("target").distinct().collect()}
    flags = ", ".join("1D" if c in seen else "0D" for c in CLASSES)
    return Pipeline(stages=[scaler, VectorAssembler(inputCols=scaled, outputCol="features"), each,
                            SQLTransformer(statement=f"SELECT *, array({flags}) AS {SEEN} FROM __THIS__")]).fit(data)


def class_probabilities(scored: DataFrame, kind: str) -> DataFrame:
    """Add prob_down/neutral/up indexed by class (0 when the class was absent) and the argmax class."""
    if kind == "boosted":
        # One-vs-rest margins to per-class logistic scores, normalised to sum to 1.
        raw = vector_to_array("rawPrediction")
        scores = F.zip_with(raw, F.slice(SEEN, 1, F.size(raw)), lambda m, seen: seen / (1.0 + F.exp(-2.0 * m)))
        probs = F.transform(scores, lambda s: s / F.aggregate(scores, F.lit(0.0), lambda a, x: a + x))
    elif isinstance(scored.schema["probability"].dataType, ArrayType):
        probs = F.col("probability")
    else:  # a bundle that an MLlib forest was saved in
        probs = vector_to_array("probability")
    df = scored.withColumn("_p", probs)
    cols = {f"prob_{n}": F.coalesce(F.try_element_at("_p", F.lit(i + 1)), F.lit(0.0))
            for i, n in enumerate(["down", "neutral", "up"])}
    df = df.withColumns(cols)
    best = F.greatest("prob_down", "prob_neutral", "prob_up")
    pred = (F.when(F.col("prob_down") == best, F.lit(-1)).when(F.col("prob_neutral") == best, F.lit(0))
            .otherwise(F.lit(1)))
    return df.withColumn("prediction", pred.cast("int")).withColumn("confidence", best).drop("_p")


MODEL_OUTPUTS = ["prediction", "label", "prob_down", "prob_neutral", "prob_up", "confidence"]


def complete(inputs: list[str] = MODEL_INPUTS) -> Column:
    cond = F.lit(True)
    for c in inputs:
        cond = cond & F.col(c).isNotNull()
    return cond


def score(rows: DataFrame, model: PipelineModel | None, kind: str = "forest", inputs: list[str] = MODEL_INPUTS,
          label_fallback: str = "UNKNOWN") -> DataFrame:
    """Predict class, label, probabilities and confidence; all NULL without a model or a complete row.

    Incomplete rows are scored on zero placeholders and then blanked, so every
    input row survives the assembler.
    """
    if model is None:
        nulls = {c: F.lit(None).cast("string" if c == "label" else ("int" if c == "prediction" else "double"))
                 for c in MODEL_OUTPUTS}
        return rows.withColumns(nulls)
    kept = rows.withColumn("_complete", complete(inputs))
    kept = kept.withColumns({f"_orig_{c}": F.col(c) for c in inputs})
    filled = kept.fillna(0.0, subset=inputs)
    out = class_probabilities(model.transform(filled), kind)
    out = out.withColumn("label", direction_label_name(F.col("prediction"), label_fallback))
    blank = {c: F.when(F.col("_complete"), F.col(c)) for c in MODEL_OUTPUTS}
    out = out.withColumns(blank).withColumns({c: F.col(f"_orig_{c}") for c in inputs})
    drop = ["_complete", SEEN, "features", "rawPrediction", "probability"] + [f"_orig_{c}" for c in inputs]
    drop += [f"{c}__z" for c in inputs]
    return out.drop(*[c for c in drop if c in out.columns])


def feature_importances(model: PipelineModel, inputs: list[str] = MODEL_INPUTS) -> list[tuple[str, float]]:
    """Normalised impurity importances of the fitted forest, by input name."""
    imp = model.stages[-1].featureImportances.toArray()
    return [(c, float(v)) for c, v in zip(inputs, imp)]


def save_bundle(spark: SparkSession, model: PipelineModel, path: str, meta: dict) -> None:
    """Save the pipeline and its metadata row under ``path``."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_bundle(spark: SparkSession, path: str | None):
    """``(PipelineModel, meta)`` saved at ``path``, or ``None`` when there is none."""
    if not path:
        return None
    try:
        model = PipelineModel.load(f"{path}/model")
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "No such file" in str(err):
            return None
        raise
    return model, meta
