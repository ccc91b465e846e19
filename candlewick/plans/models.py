"""Training, scoring and champion/challenger jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import evaluation as E
from candlewick.operators import experiments as X
from candlewick.operators import hourly as H
from candlewick.operators import live as L
from candlewick.operators import modeling as MD
from candlewick.plans import inputs
from candlewick.functions.series import times_at
from candlewick.schemas import MODEL_INPUTS
from candlewick.session import run_folder, side_by_side
from candlewick.sources import points as P
from candlewick.sources.candles import latest_per_key
from candlewick.sources.sinks import write_features
from candlewick.sources.tables import read_table

KEYS = ["crypto_id", "candle_time"]
MIN_TRAINING_ROWS = 100


def training_rows(features: DataFrame, inputs_: list[str] = MODEL_INPUTS, time: str = "candle_time",
                  folder: str = "training_rows") -> DataFrame:
    """Complete rows with the model's inputs, from a table written once under the checkpoint root.

    Training passes over these rows many times; reading a plain table keeps
    each pass from re-planning (or re-running) the indicator windows. It is written
    before the filter: Spark would compute each indicator again inside a condition on it.
    """
    spark = features.sparkSession
    path = run_folder(spark, folder)
    features.select("crypto_id", time, *inputs_, F.col("target").cast("int")).write.parquet(path)
    return H.complete_rows(spark.read.parquet(path), inputs_)


def _rows(spark, data_dir):
    return training_rows(H.hourly_features(inputs.merged_candles(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = MD.SEED) -> DataFrame:
    """Seeded class-preserving train/test split of the complete hourly rows."""
    return MD.stratified_split(_rows(spark, data_dir), KEYS, seed=seed).select(*KEYS, "target", "is_test")


def standard_scale(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Mean and population deviation of each model input over the fit set."""
    rows = _rows(spark, data_dir)
    if cutoff is not None:
        rows = rows.filter(F.col("candle_time") < F.lit(cutoff))
    return MD.scaler_table(rows)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the complete hourly rows."""
    return MD.class_weights(_rows(spark, data_dir))


def _stratified(rows: DataFrame) -> DataFrame:
    return MD.stratified_split(rows, KEYS)


def split_at(time: str, cutoff) -> Callable[[DataFrame], DataFrame]:
    """A split that trains on rows up to and including ``cutoff`` and tests on later ones."""
    return lambda rows: rows.withColumn("is_test", F.col(time) > F.lit(cutoff))


class NoTrainingRows(ValueError):
    """There is no complete row to train on."""


def fit_and_evaluate(spark: SparkSession, rows: DataFrame, kind: str = "forest", params: dict | None = None,
                     inputs_: list[str] = MODEL_INPUTS, split: Callable[[DataFrame], DataFrame] = _stratified):
    """Split (which adds ``is_test``), fit on the training side and score the test side.

    Returns ``(model, scored test rows, metrics dict)``. The split and the scored rows are
    written under the checkpoint root and read back, so nothing upstream is recomputed later.
    """
    path = run_folder(spark, f"{kind}_split")
    split(rows).write.parquet(path)
    parts = spark.read.parquet(path)
    counts = parts.agg(F.count_if(~F.col("is_test")).alias("n_train_samples"),
                       F.count_if(F.col("is_test")).alias("n_test_samples")).first()
    if counts["n_train_samples"] + counts["n_test_samples"] == 0:
        raise NoTrainingRows("no complete training rows")
    train = parts.filter(~F.col("is_test")).drop("is_test")
    test = parts.filter(F.col("is_test")).drop("is_test")
    model = MD.fit_direction_model(train, kind, params, inputs=inputs_)
    path = run_folder(spark, f"{kind}_test_scores")
    MD.score(test, model, kind, inputs=inputs_).write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    pairs = scored.select(F.col("target").alias("actual"), F.col("prediction").alias("predicted"))
    metrics = E.classification_metrics(pairs).drop("n").first().asDict()
    metrics.update(counts.asDict())
    metrics["n_features"] = len(inputs_)
    return model, scored, metrics


def _test_output(scored: DataFrame) -> DataFrame:
    return scored.select(*KEYS, "target", "prediction", "prob_down", "prob_neutral", "prob_up")


def train_forest(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the balanced forest on the training rows and score the held-out rows; the bundle is saved."""
    model, scored, metrics = fit_and_evaluate(spark, _rows(spark, data_dir), "forest")
    MD.save_bundle(spark, model, model_dir or run_folder(spark, "forest"),
                   {"profile": "hourly", "kind": "forest", "features": MODEL_INPUTS, "params": MD.FOREST,
                    "metrics": metrics})
    return _test_output(scored)


def train_boosted(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the one-vs-rest boosted classifier (unweighted) and score the held-out rows."""
    model, scored, metrics = fit_and_evaluate(spark, _rows(spark, data_dir), "boosted")
    MD.save_bundle(spark, model, model_dir or run_folder(spark, "boosted"),
                   {"profile": "hourly", "kind": "boosted", "features": MODEL_INPUTS, "params": MD.BOOSTED,
                    "metrics": metrics})
    return _test_output(scored)


def train_direction_model(spark: SparkSession, features: DataFrame, model_dir: str, slot: str = "champion",
                          profile: str = "hourly"):
    """Train the forest on complete feature rows and save a bundle; returns (metrics row dict, importances)."""
    model, _, m = fit_and_evaluate(spark, training_rows(features), "forest")
    imp = MD.feature_importances(model)
    top = sorted(imp, key=lambda x: (-x[1], x[0]))[:10]
    MD.save_bundle(spark, model, model_dir, {"profile": profile, "kind": "forest", "slot": slot,
                                             "features": MODEL_INPUTS, "params": MD.FOREST, "metrics": m,
                                             "top_features": top})
    return m, top


def direction_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the direction forest on hourly features, save the bundle, report hold-out metrics."""
    features = H.hourly_features(inputs.merged_candles(spark, data_dir))
    m, _ = train_direction_model(spark, features, model_dir or run_folder(spark, "direction_model"))
    schema = ("accuracy double, precision_weighted double, recall_weighted double, f1_weighted double, "
              "n_train_samples long, n_test_samples long, n_features long")
    return spark.createDataFrame([tuple(m[k] for k in ["accuracy", "precision_weighted", "recall_weighted",
                                                        "f1_weighted", "n_train_samples", "n_test_samples",
                                                        "n_features"])], schema)


def top_features(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The ten inputs with the highest impurity importance in the trained direction forest."""
    features = H.hourly_features(inputs.merged_candles(spark, data_dir))
    _, top = train_direction_model(spark, features, model_dir or run_folder(spark, "direction_model"))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(top)],
                                 "rank int, feature string, importance double")


def retrain_challenger(spark: SparkSession, data_dir: str, models_root: str | None = None,
                       features_out: str | None = None) -> DataFrame:
    """Rebuild hourly features from candle responses (else the landed candles) and train the challenger."""
    candles = inputs.hourly_candles_tagged(spark, data_dir)
    if candles.limit(1).count() == 0:
        candles = inputs.merged_candles(spark, data_dir)
    features = H.hourly_features(candles.select("crypto_id", "candle_time", "symbol", "open", "high", "low",
                                                "close", "price", "volume", "quote_volume"))
    path = features_out or run_folder(spark, "retrain_features")
    write_features(features.drop("next_return"), path)
    stored = spark.read.parquet(path)
    n = H.complete_rows(stored).count()
    schema = "status string, n_rows long, accuracy double, f1_weighted double, model_slot string"
    if n < MIN_TRAINING_ROWS:
        return spark.createDataFrame([("insufficient_data", n, None, None, None)], schema)
    root = models_root or run_folder(spark, "models")
    m, _ = train_direction_model(spark, stored, f"{root}/challenger", slot="challenger")
    return spark.createDataFrame([("trained", n, m["accuracy"], m["f1_weighted"], "challenger")], schema)


def champion_bundle(spark: SparkSession, data_dir: str, models_root: str | None):
    """The champion bundle under ``models_root``, training one from the hourly history when there is none."""
    root = models_root or run_folder(spark, "models")
    found = MD.load_bundle(spark, f"{root}/champion")
    if found is None:
        features = H.hourly_features(inputs.merged_candles(spark, data_dir))
        train_direction_model(spark, features, f"{root}/champion")
        found = MD.load_bundle(spark, f"{root}/champion")
    return root, found


def _live_rows(spark, data_dir):
    buf = L.price_buffer(inputs.valid_ticks(spark, data_dir, distinct=False))
    return L.with_live_features(buf).drop("prices")


def score(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Score live feature rows with the champion bundle."""
    _, (model, meta) = champion_bundle(spark, data_dir, models_root)
    out = MD.score(_live_rows(spark, data_dir), model, **X.scoring(meta))
    return out.select("msg_partition", "msg_offset", "crypto_id", *MD.MODEL_OUTPUTS)


def ab_route(spark: SparkSession, data_dir: str, ratio: float = X.CHAMPION_RATIO, has_challenger: bool = True) -> DataFrame:
    """Champion or challenger for every tick that gets a prediction (from its asset's 25th valid tick)."""
    buf = L.price_buffer(inputs.valid_ticks(spark, data_dir, distinct=False), size=25)
    eligible = buf.filter(F.col("data_points") >= 25)
    return X.route(eligible, ratio, has_challenger).select("msg_partition", "msg_offset", "crypto_id", "model_variant")


def ab_score(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Score each live tick with its routed variant's model, tagging the variant used."""
    root, (champion, meta) = champion_bundle(spark, data_dir, models_root)
    challenger = MD.load_bundle(spark, f"{root}/challenger")
    out = X.ab_score(_live_rows(spark, data_dir), champion, challenger and challenger[0], X.scoring(meta),
                     challenger and X.scoring(challenger[1]))
    return out.select("msg_partition", "msg_offset", "crypto_id", "model_variant", *MD.MODEL_OUTPUTS)


def challenger_promotion(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Accuracy of each variant's stored predictions and whether the challenger replaces the champion.

    With ``models_root``, a winning challenger is promoted there and the old
    champion kept as backup.
    """
    wide = P.pivot_points(read_table(spark, data_dir, "price_points"))
    result = E.variant_accuracy(E.scored_points(E.realised_moves(wide)))
    if models_root is not None and result.filter(F.col("promote")).limit(1).count() > 0:
        X.promote(spark, models_root)
    return result


def sparse_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the direction forest on the sparse profile's 12 inputs, for assets with short histories.

    Used when no hourly feature table exists; the bundle records the sparse
    profile and its input order so live scoring can tell the two apart.
    """
    from candlewick.operators import sparse as SP
    from candlewick.schemas import SPARSE_MODEL_INPUTS

    feats = SP.sparse_features(inputs.sparse_candles(spark, data_dir))
    model, _, m = fit_and_evaluate(spark, training_rows(feats, SPARSE_MODEL_INPUTS, folder="sparse_training_rows"), inputs_=SPARSE_MODEL_INPUTS)
    MD.save_bundle(spark, model, model_dir or run_folder(spark, "sparse_model"),
                   {"profile": "sparse", "kind": "forest", "features": SPARSE_MODEL_INPUTS, "params": MD.FOREST,
                    "metrics": m})
    schema = ("accuracy double, precision_weighted double, recall_weighted double, f1_weighted double, "
              "n_train_samples long, n_test_samples long, n_features long")
    return spark.createDataFrame([tuple(m[k] for k in ["accuracy", "precision_weighted", "recall_weighted",
                                                        "f1_weighted", "n_train_samples", "n_test_samples",
                                                        "n_features"])], schema)


def _majority_share(scored: DataFrame) -> float | None:
    """Share of the most frequent class among scored test rows: what always naming it would get right."""
    sizes = [r["count"] for r in scored.groupBy("target").count().collect()]
    return max(sizes) / sum(sizes) if sizes else None


def live_model_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the direction forest on the features that it is served with, and test it on later ticks only.

    The cut-off is the earliest time with 80 % of the complete rows (85 % of fewer than 100) at or before it.
    """
    ticks = L.labelled_features(inputs.valid_ticks(spark, data_dir, distinct=False)).filter("fetch_time IS NOT NULL")
    rows = training_rows(ticks, time="fetch_time", folder="live_training_rows")
    n = rows.count()
    if not n:
        raise NoTrainingRows("no complete live rows")
    cutoff, = times_at(rows, "fetch_time", [-(-n * (85 if n < 100 else 80) // 100)])
    model, scored, m = fit_and_evaluate(spark, rows, split=split_at("fetch_time", cutoff))
    m["majority_share"] = _majority_share(scored)
    MD.save_bundle(spark, model, model_dir or run_folder(spark, "live_model"),
                   {"profile": "live", "kind": "forest", "features": MODEL_INPUTS, "params": MD.FOREST, "metrics": m})
    names = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted", "majority_share"]
    sizes = ["n_train_samples", "n_test_samples", "n_features"]
    return spark.createDataFrame([(cutoff, *(m[c] for c in names + sizes))], "cutoff_time timestamp, " + ", ".join(
        [f"{c} double" for c in names] + [f"{c} long" for c in sizes]))


def walk_forward_validation(spark: SparkSession, data_dir: str, out: str | None = None, folds: int = 5) -> DataFrame:
    """Retrain at successive dates on all that was known, and test on the candles up to the next date.

    Each fold's bundle is saved with its parameters and metrics.
    """
    rows = _rows(spark, data_dir)
    n = rows.count()
    if not n:
        raise NoTrainingRows("no complete training rows")
    cutoffs = times_at(rows, "candle_time", [-(-i * n // (folds + 1)) for i in range(1, folds + 1)] + [n])
    out = out or run_folder(spark, "walk_forward")

    def tested(fold: int, cutoff, end) -> tuple:
        model, scored, m = fit_and_evaluate(spark, rows.filter(F.col("candle_time") <= F.lit(end)),
                                            split=split_at("candle_time", cutoff))
        m["majority_share"] = _majority_share(scored)
        MD.save_bundle(spark, model, f"{out}/fold={fold}", {
            "profile": "hourly", "kind": "forest", "features": MODEL_INPUTS, "params": MD.FOREST, "metrics": m})
        return fold, cutoff, end, *(m[c] for c in (
            "n_train_samples", "n_test_samples", "accuracy", "f1_weighted", "majority_share"))

    found = side_by_side(spark, [partial(tested, i, *ends) for i, ends in enumerate(zip(cutoffs, cutoffs[1:]), 1)])
    return spark.createDataFrame(found, "fold int, cutoff_time timestamp, test_end timestamp, n_train_samples long, "
                                 "n_test_samples long, accuracy double, f1_weighted double, majority_share double")


def next_move_forecast(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """The next candle's direction for each asset by each saved model, from its latest candle.

    The models ``hourly`` and ``sparse`` under ``models_root`` are trained when they are missing. Each
    gets the inputs that its own bundle lists. An asset without all of them, or without a model, keeps
    its row with NULLs.
    """
    from candlewick.operators import sparse as SP

    root = models_root or run_folder(spark, "forecast_models")
    hourly = H.latest_candles(inputs.merged_candles(spark, data_dir), H.REACH + 1).drop("rank")
    profiles = {"hourly": (H.hourly_features(hourly), direction_model_train),
                "sparse": (SP.sparse_features(inputs.sparse_candles(spark, data_dir)), sparse_model_train)}

    def bundle(profile: str, train: Callable) -> tuple:
        found = MD.load_bundle(spark, f"{root}/{profile}")
        if found is None:
            try:
                train(spark, data_dir, f"{root}/{profile}")
                found = MD.load_bundle(spark, f"{root}/{profile}")
            except NoTrainingRows:
                pass
        return found or (None, {})

    bundles = side_by_side(spark, [partial(bundle, profile, train) for profile, (_, train) in profiles.items()])
    found = None
    for (profile, (features, _)), (model, meta) in zip(profiles.items(), bundles):
        latest = latest_per_key(features, ["crypto_id"], ["candle_time"])
        rows = MD.score(latest, model, **X.scoring(meta)).select(
            F.lit(profile).alias("profile"), *KEYS, F.col("close").alias("price"), *MD.MODEL_OUTPUTS)
        found = rows if found is None else found.unionByName(rows)
    return found
