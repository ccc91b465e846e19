"""Direction models on a made-up table with a planted signal."""

import random

import pytest
from pyspark.sql import functions as F
from candlewick.operators import modeling as MD
from candlewick.schemas import MODEL_INPUTS
from candlewick.session import checkpoint_root


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(420):
        x = [rnd.gauss(0, 1) for _ in MODEL_INPUTS]
        target = -1 if x[10] < -0.5 else (1 if x[10] > 0.5 else 0)
        rows.append(("a", i, *x, target))
    cols = ", ".join(f"{c} double" for c in MODEL_INPUTS)
    return spark.createDataFrame(rows, f"crypto_id string, candle_time long, {cols}, target int").cache()


@pytest.fixture(scope="module")
def fitted(spark, planted):
    split = MD.stratified_split(planted, ["crypto_id", "candle_time"]).cache()
    model = MD.fit_direction_model(split.filter(~F.col("is_test")).drop("is_test"))
    return split, model


def test_split_quotas(planted, fitted):
    split, _ = fitted
    n = planted.count()
    per = {r["target"]: (r["n"], r["t"]) for r in split.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    assert sum(t for _, t in per.values()) == -(-n // 5)
    assert all(abs(t - 0.2 * k) <= 1 and 0 < t < k for k, t in per.values())
    again = MD.stratified_split(planted, ["crypto_id", "candle_time"])
    assert sorted(map(tuple, again.select("candle_time", "is_test").collect())) == \
        sorted(map(tuple, split.select("candle_time", "is_test").collect()))


def test_class_quotas_small_classes():
    q = MD.class_quotas({-1: 2, 0: 50, 1: 3}, 0.15)
    assert sum(q.values()) == 9 and all(1 <= q[c] for c in q) and q[-1] < 2


def test_class_weights_law(planted):
    w = MD.class_weights(planted).collect()
    assert sum(r["n"] * r["weight"] for r in w) == pytest.approx(planted.count())


def test_forest_learns_and_probabilities_hold(spark, fitted):
    split, model = fitted
    scored = MD.score(split.filter("is_test"), model).collect()
    acc = sum(r["prediction"] == r["target"] for r in scored) / len(scored)
    assert acc > 0.8
    for r in scored:
        probs = [r["prob_down"], r["prob_neutral"], r["prob_up"]]
        assert sum(probs) == pytest.approx(1.0) and all(0 <= p <= 1 for p in probs)
        assert r["confidence"] == max(probs) and r["label"] in ("DOWN", "NEUTRAL", "UP")


def test_saved_bundle_scores_the_same(spark, fitted, tmp_path):
    split, model = fitted
    MD.save_bundle(spark, model, str(tmp_path / "m"), {"kind": "forest", "features": MODEL_INPUTS})
    loaded, meta = MD.load_bundle(spark, str(tmp_path / "m"))
    test = split.filter("is_test")
    a = sorted((r.candle_time, r.prediction, r.prob_up) for r in MD.score(test, model).collect())
    b = sorted((r.candle_time, r.prediction, r.prob_up) for r in MD.score(test, loaded).collect())
    assert a == b and meta["features"] == MODEL_INPUTS
    assert MD.load_bundle(spark, str(tmp_path / "missing")) is None


def test_incomplete_rows_stay_unscored(spark, fitted):
    split, model = fitted
    rows = split.limit(5).withColumn("rsi", F.when(F.col("candle_time") % 2 == 0, F.col("rsi")))
    out = MD.score(rows, model).collect()
    assert len(out) == 5
    for r in out:
        assert (r["prediction"] is None) == (r["rsi"] is None)
    none = MD.score(rows, None).collect()
    assert all(r["prediction"] is None and r["label"] is None for r in none)


def test_training_layout_follows_the_rows_alone(spark):
    from candlewick.operators.modeling import placed_for_training

    rows = spark.range(5000).selectExpr("pmod(hash(id), 1000) / 7 AS x", "id % 13 AS y", "cast(id % 3 AS int) - 1 AS target")
    one, many = (placed_for_training(rows.repartition(n), ["x", "y"]) for n in (1, 7))
    assert one.rdd.getNumPartitions() == 5 and one.rdd.glom().collect() == many.rdd.glom().collect()


def test_boosting_gives_an_absent_class_nothing(planted):
    train = planted.filter("target != 0").limit(120)
    model = MD.fit_direction_model(train, "boosted", {"maxIter": 2, "maxDepth": 2})
    for r in MD.score(planted.limit(40), model, "boosted").collect():
        assert r.prob_neutral == 0.0 and r.prob_down + r.prob_up == pytest.approx(1.0) and r.prediction in (-1, 1)


def test_cut_times_hold_their_ranks(spark):
    import datetime as dt

    from candlewick.functions.series import times_at
    from series_data import T0

    rnd = random.Random(4)
    times = sorted(T0 + dt.timedelta(hours=rnd.randint(0, 90)) for _ in range(200))
    rows = spark.createDataFrame([(t,) for t in times] + [(None,)], "t timestamp")
    ranks = [1, 40, 160, 200]
    assert times_at(rows, "t", ranks) == [times[r - 1] for r in ranks]


@pytest.fixture
def small_forests(monkeypatch):
    monkeypatch.setitem(MD.FOREST, "numTrees", 3)
    monkeypatch.setitem(MD.FOREST, "maxDepth", 4)


def test_live_model_is_tested_on_later_ticks_only(spark, data_root, small_forests, tmp_path):
    from candlewick.plans import models

    r = models.live_model_train(spark, f"{data_root}/sf0.001", str(tmp_path / "m")).first()
    n = r.n_train_samples + r.n_test_samples
    assert r.n_features == 21 and r.n_train_samples >= 0.8 * n and 0 <= r.accuracy <= 1 and r.majority_share >= 1 / 3
    _, meta = MD.load_bundle(spark, str(tmp_path / "m"))
    assert meta["profile"] == "live" and meta["features"] == MODEL_INPUTS
    # Indicators are stored for every tick and filtered afterwards, so that none is computed twice.
    assert spark.read.parquet(f"{checkpoint_root(spark)}/live_training_rows/*").count() > n


def test_folds_follow_each_other(spark, data_root, small_forests, tmp_path):
    from candlewick.plans import models

    rows = models.walk_forward_validation(spark, f"{data_root}/sf0.01", str(tmp_path / "f"), folds=2).collect()
    assert [r.fold for r in rows] == [1, 2] and rows[0].test_end == rows[1].cutoff_time < rows[1].test_end
    assert rows[0].n_train_samples + rows[0].n_test_samples == rows[1].n_train_samples
    assert MD.load_bundle(spark, str(tmp_path / "f/fold=2"))[1]["metrics"]["accuracy"] == rows[1].accuracy


def test_forecast_takes_the_inputs_of_each_saved_model(spark, data_root, planted, tmp_path):
    from candlewick.plans import inputs, models

    few = ["price_change_1h", "rsi"]
    for profile, names in (("hourly", MODEL_INPUTS), ("sparse", few)):
        model = MD.fit_direction_model(planted, params={"numTrees": 3, "maxDepth": 3}, inputs=names)
        MD.save_bundle(spark, model, f"{tmp_path}/{profile}", {"kind": "forest", "features": names})
    folder = f"{data_root}/sf0.01"
    rows = models.next_move_forecast(spark, folder, str(tmp_path)).collect()
    for profile, candles in (("hourly", inputs.merged_candles(spark, folder)), ("sparse", inputs.sparse_candles(spark, folder))):
        last = {r.crypto_id: r.t for r in candles.groupBy("crypto_id").agg(F.max("candle_time").alias("t")).collect()}
        own = [r for r in rows if r.profile == profile]
        assert {r.crypto_id: r.candle_time for r in own} == last and len(own) == len(last)
    for r in rows:
        probs = [r.prob_down, r.prob_neutral, r.prob_up]
        assert (r.prediction is None) == (r.label is None) == (probs[0] is None)
        assert r.prediction is None or sum(probs) == pytest.approx(1.0) and r.confidence == max(probs)


def test_backtest_earns_the_moves_it_followed(spark):
    import datetime as dt

    from candlewick.operators.evaluation import daily_returns
    from series_data import T0

    at = lambda hours: T0 + dt.timedelta(hours=hours)
    rows = [("a", at(0), 100.0, 1.0, "champion"), ("a", at(1), 110.0, -1.0, "champion"), ("a", at(2), None, 1.0, "champion"),
            ("a", at(25), 121.0, 0.0, "champion"), ("a", at(26), 0.0, 1.0, "champion"), ("a", at(27), 5.0, 1.0, "champion"),
            ("b", at(1), 10.0, 1.0, "challenger"), ("b", at(3), 5.0, 1.0, None)]
    found = daily_returns(spark.createDataFrame(
        rows, "crypto_id string, point_time timestamp, price double, prediction double, model_variant string"), block_rows=2)
    assert {(r.model_variant, r.day.day): tuple(round(x, 9) for x in r[2:]) for r in found.collect()} == {
        ("champion", 1): (2, 0.0, 0.0, 0.0), ("champion", 2): (1, 0.0, 0.0, 0.0), ("challenger", 1): (1, -0.5, -0.5, 0.5)}


def test_training_rows_are_stored_before_they_are_filtered(spark):
    import datetime as dt

    from candlewick.plans.models import training_rows
    from series_data import T0

    rows = [("a", T0 + dt.timedelta(hours=i), None if i < 3 else 1.0, i % 3 - 1) for i in range(10)]
    features = spark.createDataFrame(rows, "crypto_id string, candle_time timestamp, x double, target int")
    kept = training_rows(features, ["x"])
    assert kept.count() == 7 and spark.read.parquet(*kept.inputFiles()).count() == 10


def test_boosting_keeps_no_node_of_each_row(planted):
    from candlewick.operators.modeling import ROWS_PER_BOOSTING_PARTITION, ROWS_PER_TRAINING_PARTITION

    model = MD.fit_direction_model(planted, "boosted", {"maxIter": 1, "maxDepth": 2})
    assert not model.stages[2].getClassifier().getCacheNodeIds()
    assert ROWS_PER_BOOSTING_PARTITION > ROWS_PER_TRAINING_PARTITION


def test_independent_jobs_run_side_by_side(spark):
    import threading

    from candlewick.session import side_by_side

    both = threading.Barrier(2, timeout=60)
    assert side_by_side(spark, [lambda n=n: (both.wait() >= 0) * spark.range(n).count() for n in (3, 4)]) == [3, 4]
