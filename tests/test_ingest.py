"""Decoding, validation and payload parsing on small made-up records."""

import datetime as dt
import json

from candlewick.schemas import TICK_MESSAGES
from candlewick.sources import candles as C
from candlewick.sources import snapshots as S
from candlewick.sources import ticks as TK

T0 = dt.datetime(2026, 3, 1)


def tick(crypto_id, price, **extra):
    # A made-up tick message value in the producer's format.
    body = {"crypto_id": crypto_id, "symbol": "X", "price_usd": price, "market_cap": 1.0, "volume_24h": 2.0,
            "change_24h_percent": 0.1, "last_updated": 1772323349, "fetch_timestamp": "2026-03-01T00:03:40.778571+00:00"}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...})


def messages(spark, values):
    rows = [(0, i, "k", v, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TICK_MESSAGES)


def test_only_usable_ticks_pass(spark):
    # Made-up messages; the fourth is JSON cut short on purpose.
    values = [tick("", 1.0), tick("a", None), tick("a", 0.0), '{"crypto_id": "a", "price_usd": 1', tick("a", -1.0),
              tick(..., 5.0), tick(" a", 2.0)]
    valid, rejected = TK.split_valid(TK.decode_ticks(messages(spark, values)))
    kept = sorted((r.crypto_id, r.price_usd) for r in valid.collect())
    assert kept == [(" a", 2.0), ("a", -1.0)]
    assert rejected.count() == 5 and rejected.filter("msg_value IS NULL").count() == 0


def test_nan_becomes_null_and_strings_stay(spark):
    raw = tick("a", 3.0).replace('"volume_24h": 2.0', '"volume_24h": NaN')
    r = TK.decode_ticks(messages(spark, [raw])).first()
    assert r.volume_24h is None and r.price_usd == 3.0 and r.fetch_time == dt.datetime(2026, 3, 1, 0, 3, 40, 778571)


def test_snapshot_metrics_absent_null_and_present(spark):
    # A made-up price-API payload: one complete asset, one with a null and an absent metric, one empty.
    payload = json.dumps({"a": {"usd": 10.0, "usd_market_cap": 1.0, "usd_24h_vol": 2.0, "usd_24h_change": 0.5,
                                "last_updated_at": 1772325674},
                          "b": {"usd": None, "usd_market_cap": 3.0, "last_updated_at": 1772325674}, "c": {}})
    # Snapshot 4 is the same payload cut short on purpose.
    rows = [(1, T0, 200, payload), (1, T0, 200, payload), (2, T0, 429, '{"error": "rate"}'), (3, T0, 504, None),
            (4, T0, 200, payload[:40])]
    snaps = spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, http_status int, payload string")
    out = {r.crypto_id: r for r in S.flatten_snapshots(snaps).collect()}
    assert set(out) == {"a", "b", "c"}
    assert out["b"].price_usd is None and out["b"].volume_24h == 0.0 and out["b"].market_cap == 3.0
    assert out["c"].price_usd == 0.0 and out["a"].symbol == "A" and out["a"].fetch_time == T0


def test_published_messages_decode_to_the_ticks(spark):
    payload = json.dumps({"alpha": {"usd": 0.1 + 0.2, "usd_market_cap": None, "usd_24h_vol": 1e22,
                                    "usd_24h_change": -3.25, "last_updated_at": 1772325674}})
    snaps = spark.createDataFrame([(1, dt.datetime(2026, 3, 1, 1, 2, 3, 456789), 200, payload)],
                                  "snapshot_id long, fetched_at timestamp, http_status int, payload string")
    ticks = S.flatten_snapshots(snaps)
    msgs = S.encode_ticks(ticks)
    decoded = TK.decode_ticks(msgs.selectExpr("0 AS msg_partition", "0L AS msg_offset", "msg_key", "msg_value",
                                              "CAST(NULL AS TIMESTAMP) AS broker_time")).first()
    t = ticks.first()
    assert (decoded.crypto_id, decoded.price_usd, decoded.market_cap, decoded.volume_24h, decoded.last_updated,
            decoded.fetch_time) == (t.crypto_id, t.price_usd, None, t.volume_24h, t.last_updated, t.fetch_time)


def test_candle_responses_overlap_and_errors(spark):
    # Made-up candle responses, including an error body and text that is not JSON.
    def body(close, hours):
        return json.dumps({"Response": "Success", "Data": {"Data": [
            {"time": 1765130400 + 3600 * h, "high": 2.0, "low": 1.0, "open": 1.5, "close": close,
             "volumefrom": 0.0, "volumeto": 5.0} for h in hours]}})

    rows = [(1, "AUR", T0, body(1.0, [0, 1])), (2, "AUR", T0 + dt.timedelta(hours=1), body(2.0, [1, 2])),
            (3, "AUR", T0, '{"Response": "Error", "Data": {}}'), (4, "AUR", T0, "not json")]
    resp = spark.createDataFrame(rows, "response_id long, symbol string, requested_at timestamp, body string")
    out = sorted((r.candle_time, r.close, r.volume, r.response_id) for r in C.parse_ohlcv(resp).collect())
    assert [c[1] for c in out] == [1.0, 2.0, 2.0] and out[0][2] == 0.0 and out[1][3] == 2


def test_candle_upsert_is_idempotent(spark, tmp_path):
    rows = [("a", T0, "A", 1.0, 2.0, 0.5, 1.5, 10.0, 5.0, T0), ("a", T0, "A", 1.0, 2.0, 0.5, 1.6, 10.0, 5.0,
                                                                T0 + dt.timedelta(hours=1)),
            ("a", T0 + dt.timedelta(hours=1), "A", 1.0, 2.0, 0.5, 1.7, None, None, T0)]
    schema = ("crypto_id string, candle_time timestamp, symbol string, open double, high double, low double, "
              "close double, volume double, quote_volume double, fetched_at timestamp")
    landed = spark.createDataFrame(rows, schema)
    table = str(tmp_path / "candles")
    first = sorted(map(tuple, C.upsert_candles(spark, landed, table).collect()))
    again = sorted(map(tuple, C.upsert_candles(spark, landed, table).collect()))
    assert first == again and len(first) == 2 and [r[6] for r in first] == [1.6, 1.7]


def test_candle_table_has_few_files_for_each_asset(spark, tmp_path):
    hours = spark.range(40 * 24).selectExpr(
        "concat('asset', id % 40) AS crypto_id", "timestamp_seconds(3600 * id) AS candle_time", "'A' AS symbol",
        *(f"1.0D AS {c}" for c in ("open", "high", "low", "close", "volume", "quote_volume")),
        "timestamp_seconds(0) AS fetched_at")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # as many tasks write as would with many rows
    try:
        table = C.upsert_candles(spark, hours, str(tmp_path / "candles"))
    finally:
        spark.conf.set(merging, before)
    assert table.count() == 40 * 24 and len(table.inputFiles()) <= 40 + 8
