"""Late, split and odd input loses nothing."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from candlewick.operators import evaluation as E
from candlewick.sources.candles import MERGED_COLUMNS, upsert_candles
from candlewick.sources.snapshots import flatten_snapshots
from candlewick.sources.tables import read_table


def newest_first(table, time, folder):
    """Write a table as four files that a stream reads one by one, the newest rows first."""
    part = F.ntile(4).over(Window.orderBy(F.desc(time)))
    rows = table.withColumn("_part", part).cache()
    for k in (1, 2, 3, 4):
        rows.filter(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_an_asset_without_an_object_gives_no_tick(spark):
    row = (1, 200, '{"a": null, "b": {"usd": 2.0}}')
    snapshots = spark.createDataFrame([row], "snapshot_id long, http_status int, payload string").withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(0)))
    assert [(r.crypto_id, r.price_usd) for r in flatten_snapshots(snapshots).collect()] == [("b", 2.0)]


def test_number_like_asset_ids_stay_text(spark, sf001, tmp_path):
    landed = read_table(spark, sf001, "hourly_candles").limit(5).withColumn("crypto_id", F.lit("007"))
    for _ in range(2):
        table = upsert_candles(spark, landed, str(tmp_path / "candles"))
        assert table.columns == MERGED_COLUMNS and {r.crypto_id for r in table.collect()} == {"007"}


def test_a_variant_without_a_realised_move_is_reported(spark):
    rows = [(1, 1, "champion"), (None, 0, "challenger"), (0, 1, "champion")]
    found = E.variant_accuracy(spark.createDataFrame(rows, "actual int, predicted int, model_variant string")).collect()
    assert sorted((r.model_variant, r.n_scored, r.accuracy, r.promote) for r in found) == [
        ("challenger", 0, None, False), ("champion", 2, 0.5, False)]


def test_recent_candles_across_months(spark, sf001):
    from candlewick.plans import hourly, inputs

    times = {}
    for r in inputs.merged_candles(spark, sf001).collect():
        times.setdefault(r.crypto_id, []).append(r.candle_time)
    expected = {(a, t, i + 1) for a, ts in times.items() for i, t in enumerate(sorted(ts, reverse=True)[:40])}
    assert {(r.crypto_id, r.candle_time, r["rank"]) for r in hourly.recent_n(spark, sf001, 40).collect()} == expected
