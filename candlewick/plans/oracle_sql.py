"""DuckDB SQL stating what the deterministic jobs return.

Each constant is a complete query over views named like the landed tables.
They are plain whole-table windows and aggregates, written independently of
the Spark plans, and the test suite compares the two.
"""

from __future__ import annotations

# Hourly candles, one row per asset and hour: the latest fetch.
_MERGED = """
merged AS (
  SELECT crypto_id, candle_time, symbol, open, high, low, close, close AS price, volume, quote_volume, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY crypto_id, candle_time ORDER BY fetched_at DESC) AS rn
        FROM hourly_candles) WHERE rn = 1)"""

# Tick records decoded with the tick schema; NaN and infinities become NULL.
_TICKS = r"""
msgs AS (SELECT DISTINCT msg_partition, msg_offset, msg_key, msg_value, broker_time FROM tick_messages),
dec AS (
  SELECT msg_partition, msg_offset, msg_key, msg_value, broker_time,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value::JSON) = 'OBJECT' THEN msg_value::JSON END AS j
  FROM msgs),
ticks AS (
  SELECT msg_partition, msg_offset, msg_key, broker_time, msg_value,
         j->>'crypto_id' AS crypto_id, j->>'symbol' AS symbol,
         CASE WHEN isfinite(TRY_CAST(j->>'price_usd' AS DOUBLE)) THEN TRY_CAST(j->>'price_usd' AS DOUBLE) END AS price_usd,
         CASE WHEN isfinite(TRY_CAST(j->>'market_cap' AS DOUBLE)) THEN TRY_CAST(j->>'market_cap' AS DOUBLE) END AS market_cap,
         CASE WHEN isfinite(TRY_CAST(j->>'volume_24h' AS DOUBLE)) THEN TRY_CAST(j->>'volume_24h' AS DOUBLE) END AS volume_24h,
         CASE WHEN isfinite(TRY_CAST(j->>'change_24h_percent' AS DOUBLE)) THEN TRY_CAST(j->>'change_24h_percent' AS DOUBLE) END AS change_24h_percent,
         TRY_CAST(j->>'last_updated' AS BIGINT) AS last_updated,
         TRY_CAST(j->>'fetch_timestamp' AS TIMESTAMPTZ) AS fetch_time
  FROM dec),
valid AS (SELECT * FROM ticks
          WHERE crypto_id IS NOT NULL AND crypto_id <> '' AND price_usd IS NOT NULL AND price_usd <> 0)"""

# Valid ticks numbered per asset in event order.
_SEQ = _TICKS + """,
seq AS (SELECT *, price_usd AS p,
               row_number() OVER (PARTITION BY crypto_id ORDER BY fetch_time NULLS FIRST, msg_offset, msg_partition) AS n
        FROM valid)"""

_W_TICK = "PARTITION BY crypto_id ORDER BY n"
_W_CANDLE = "PARTITION BY crypto_id ORDER BY candle_time"


def _rows(k: int, order: str) -> str:
    return f"({order} ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"


TICK_VALIDATE = "WITH" + _TICKS + """
SELECT msg_partition, msg_offset, crypto_id, price_usd, market_cap, volume_24h, change_24h_percent, fetch_time
FROM valid"""

TIME_NORMALIZE = "WITH" + _TICKS + """
SELECT msg_partition, msg_offset,
       CASE WHEN last_updated IS NOT NULL AND last_updated <> 0 THEN to_timestamp(last_updated) END AS last_updated_time,
       fetch_time,
       strftime(fetch_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS fetch_text,
       (epoch_us(fetch_time) - epoch_us(CASE WHEN last_updated <> 0 THEN to_timestamp(last_updated) END)) / 1e6 AS age_seconds
FROM ticks"""

SYMBOL_DERIVE = """
WITH d AS (SELECT crypto_id, upper(substr(crypto_id, 1, 3)) AS derived_symbol, symbol AS registry_symbol
           FROM coin_registry)
SELECT crypto_id, derived_symbol, registry_symbol, derived_symbol = registry_symbol AS same,
       count(*) OVER (PARTITION BY derived_symbol) AS n_sharing
FROM d"""

SNAPSHOT_INGEST = """
WITH s AS (SELECT DISTINCT snapshot_id, fetched_at, payload FROM quote_snapshots
           WHERE http_status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
e AS (SELECT s.snapshot_id, s.fetched_at, je.key AS crypto_id, je.value AS o
      FROM s, json_each(s.payload::JSON) AS je WHERE json_type(je.value) = 'OBJECT')
SELECT snapshot_id, crypto_id, upper(substr(crypto_id, 1, 3)) AS symbol,
       CASE WHEN json_exists(o, '$.usd') THEN TRY_CAST(o->>'usd' AS DOUBLE) ELSE 0 END AS price_usd,
       CASE WHEN json_exists(o, '$.usd_market_cap') THEN TRY_CAST(o->>'usd_market_cap' AS DOUBLE) ELSE 0 END AS market_cap,
       CASE WHEN json_exists(o, '$.usd_24h_vol') THEN TRY_CAST(o->>'usd_24h_vol' AS DOUBLE) ELSE 0 END AS volume_24h,
       CASE WHEN json_exists(o, '$.usd_24h_change') THEN TRY_CAST(o->>'usd_24h_change' AS DOUBLE) ELSE 0 END AS change_24h_percent,
       CASE WHEN json_exists(o, '$.last_updated_at') THEN TRY_CAST(TRY_CAST(o->>'last_updated_at' AS DOUBLE) AS BIGINT) ELSE 0 END AS last_updated,
       fetched_at AS fetch_time
FROM e"""

OHLCV_PARSE = """
WITH r AS (SELECT response_id, symbol, requested_at, body::JSON AS j FROM ohlcv_responses WHERE json_valid(body)),
ok AS (SELECT * FROM r WHERE coalesce(j->>'Response', '') <> 'Error'
       AND json_type(j, '$.Data.Data') = 'ARRAY' AND json_array_length(j, '$.Data.Data') > 0),
c AS (SELECT response_id, symbol, requested_at, unnest(from_json(j->'$.Data.Data',
        '[{"time":"BIGINT","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volumefrom":"DOUBLE","volumeto":"DOUBLE"}]')) AS x
      FROM ok),
f AS (SELECT symbol, to_timestamp(x.time) AS candle_time, x.open AS open, x.high AS high, x.low AS low, x.close AS close,
             x.close AS price, x.volumefrom AS volume, x.volumeto AS quote_volume, response_id,
             row_number() OVER (PARTITION BY symbol, to_timestamp(x.time) ORDER BY requested_at DESC, response_id DESC) AS rn
      FROM c)
SELECT symbol, candle_time, open, high, low, close, price, volume, quote_volume, response_id FROM f WHERE rn = 1"""

_OHLC = """
ohlc_r AS (SELECT response_id, crypto_id, requested_at, TRY_CAST(body AS DOUBLE[][]) AS a FROM ohlc_responses),
ohlc_c AS (SELECT response_id, crypto_id, requested_at, unnest(a) AS x FROM ohlc_r WHERE a IS NOT NULL),
ohlc_f AS (SELECT crypto_id, make_timestamp(CAST(x[1] AS BIGINT) * 1000) AS candle_time, x[2] AS open, x[3] AS high,
                  x[4] AS low, x[5] AS close, x[5] AS price, 0.0::DOUBLE AS volume, 0.0::DOUBLE AS market_cap, response_id,
                  row_number() OVER (PARTITION BY crypto_id, make_timestamp(CAST(x[1] AS BIGINT) * 1000)
                                     ORDER BY requested_at DESC, response_id DESC) AS rn
           FROM ohlc_c WHERE len(x) >= 5 AND x[1] IS NOT NULL AND x[2] IS NOT NULL AND x[3] IS NOT NULL
                             AND x[4] IS NOT NULL AND x[5] IS NOT NULL),
sparse AS (SELECT crypto_id, candle_time::TIMESTAMPTZ AS candle_time, open, high, low, close, price, volume,
                  market_cap, response_id FROM ohlc_f WHERE rn = 1)"""

OHLC_PARSE = "WITH" + _OHLC + "\nSELECT * FROM sparse"

HOURLY_CANDLE_UPSERT = "WITH" + _MERGED + "\nSELECT * FROM merged"

CANDLES_FROM_TICKS = "WITH" + _TICKS + """
SELECT crypto_id, date_trunc('hour', fetch_time) AS bar_start,
       arg_min(price_usd, (fetch_time, msg_offset)) AS open, max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, (fetch_time, msg_offset)) AS close, count(*) AS n_ticks,
       arg_max(volume_24h, (fetch_time, msg_offset)) FILTER (WHERE volume_24h IS NOT NULL) AS volume_24h_last
FROM valid GROUP BY 1, 2"""

_TAGGED = OHLCV_PARSE.replace("SELECT symbol, candle_time, open, high, low, close, price, volume, quote_volume, response_id FROM f WHERE rn = 1",
                              "SELECT * FROM f WHERE rn = 1")

SYMBOL_LOOKUP = "WITH parsed AS (" + _TAGGED + """)
SELECT r.crypto_id, p.symbol, p.candle_time, p.open, p.high, p.low, p.close, p.price, p.volume, p.quote_volume
FROM parsed p JOIN coin_registry r ON r.symbol = p.symbol"""

UNION_ASSETS = "WITH parsed AS (" + _TAGGED + ")," + _OHLC + """
SELECT 'hourly' AS source, r.crypto_id, p.candle_time, p.open, p.high, p.low, p.close, p.price, p.volume,
       p.quote_volume, NULL::DOUBLE AS market_cap
FROM parsed p JOIN coin_registry r ON r.symbol = p.symbol
UNION ALL
SELECT 'sparse', crypto_id, candle_time, open, high, low, close, price, volume, NULL::DOUBLE, market_cap FROM sparse"""

MESSAGE_COUNTS = "WITH" + _TICKS + """,
h AS (SELECT crypto_id, date_trunc('hour', broker_time) AS hour_start, count(*) AS n_ticks FROM valid GROUP BY 1, 2)
SELECT crypto_id, hour_start, n_ticks,
       sum(n_ticks) OVER (PARTITION BY crypto_id ORDER BY hour_start ROWS UNBOUNDED PRECEDING) AS cumulative_ticks
FROM h"""

# Hourly profile, stage by stage, over whole assets.
_HOURLY = "WITH" + _MERGED + f""",
h1 AS (SELECT *, close / NULLIF(lag(close) OVER ({_W_CANDLE}), 0) - 1 AS ret,
              coalesce(close - lag(close) OVER ({_W_CANDLE}), 0) AS d,
              greatest(high - low, abs(high - lag(close) OVER ({_W_CANDLE})), abs(low - lag(close) OVER ({_W_CANDLE}))) AS tr,
              row_number() OVER ({_W_CANDLE}) AS n
       FROM merged),
h2 AS (SELECT *,
  ret AS price_change, ret AS price_change_1h,
  close / NULLIF(lag(close, 4) OVER ({_W_CANDLE}), 0) - 1 AS price_change_4h,
  close / NULLIF(lag(close, 24) OVER ({_W_CANDLE}), 0) - 1 AS price_change_24h,
  CASE WHEN n >= 5 THEN avg(close) OVER {_rows(5, _W_CANDLE)} END AS sma_5,
  CASE WHEN n >= 15 THEN avg(close) OVER {_rows(15, _W_CANDLE)} END AS sma_15,
  CASE WHEN n >= 24 THEN avg(close) OVER {_rows(24, _W_CANDLE)} END AS sma_24,
  CASE WHEN n >= 50 THEN avg(close) OVER {_rows(50, _W_CANDLE)} END AS sma_50,
  CASE WHEN n >= 14 THEN 100 * avg(greatest(d, 0)) OVER {_rows(14, _W_CANDLE)}
       / NULLIF(avg(greatest(d, 0)) OVER {_rows(14, _W_CANDLE)} + avg(greatest(-d, 0)) OVER {_rows(14, _W_CANDLE)}, 0) END AS rsi,
  CASE WHEN n >= 20 THEN avg(close) OVER {_rows(20, _W_CANDLE)} END AS bb_middle,
  CASE WHEN n >= 20 THEN stddev_samp(close) OVER {_rows(20, _W_CANDLE)} END AS bb_std,
  max(close) OVER {_rows(20, _W_CANDLE)} = min(close) OVER {_rows(20, _W_CANDLE)} AS flat20,
  CASE WHEN count(ret) OVER {_rows(5, _W_CANDLE)} = 5 THEN stddev_samp(ret) OVER {_rows(5, _W_CANDLE)} END AS volatility_5,
  CASE WHEN count(ret) OVER {_rows(24, _W_CANDLE)} = 24 THEN stddev_samp(ret) OVER {_rows(24, _W_CANDLE)} END AS volatility_24,
  CASE WHEN count(volume) OVER {_rows(5, _W_CANDLE)} = 5 THEN avg(volume) OVER {_rows(5, _W_CANDLE)} END AS volume_sma_5,
  volume / NULLIF(lag(volume) OVER ({_W_CANDLE}), 0) - 1 AS volume_change,
  close - lag(close, 5) OVER ({_W_CANDLE}) AS momentum_5,
  close - lag(close, 12) OVER ({_W_CANDLE}) AS momentum_12,
  close - lag(close, 24) OVER ({_W_CANDLE}) AS momentum_24,
  100 * (close / NULLIF(lag(close, 5) OVER ({_W_CANDLE}), 0) - 1) AS roc_5,
  100 * (close / NULLIF(lag(close, 12) OVER ({_W_CANDLE}), 0) - 1) AS roc_12,
  CASE WHEN n >= 14 THEN avg(tr) OVER {_rows(14, _W_CANDLE)} END AS atr,
  lead(close) OVER ({_W_CANDLE}) / NULLIF(close, 0) - 1 AS next_return
  FROM h1),
h3 AS (SELECT *,
  sma_5 / NULLIF(sma_15, 0) AS sma_ratio_5_15, sma_5 / NULLIF(sma_24, 0) AS sma_ratio_5_24,
  close / NULLIF(sma_5, 0) AS price_to_sma_5, close / NULLIF(sma_50, 0) AS price_to_sma_50,
  bb_middle + 2 * bb_std AS bb_upper, bb_middle - 2 * bb_std AS bb_lower,
  volume / NULLIF(volume_sma_5, 0) AS volume_ratio,
  CASE WHEN next_return <= -0.005 THEN -1 WHEN next_return <= 0.005 THEN 0 WHEN next_return > 0.005 THEN 1 END AS target
  FROM h2),
h4 AS (SELECT *, CASE WHEN NOT flat20 THEN (close - bb_lower) / NULLIF(bb_upper - bb_lower, 0) END AS bb_position FROM h3)"""


def _ewm(col: str, span: int, horizon: int) -> str:
    beta = 1.0 - 2.0 / (span + 1.0)
    arr = f"list({col}) OVER {_rows(horizon, _W_CANDLE)}"
    return (f"list_sum(list_transform({arr}, lambda x, i: x * pow({beta!r}, len({arr}) - i))) / "
            f"list_sum(list_transform({arr}, lambda x, i: pow({beta!r}, len({arr}) - i)))")


_EMA = _HOURLY + f""",
e1 AS (SELECT *, {_ewm('close', 12, 221)} AS ema_12, {_ewm('close', 26, 479)} AS ema_26 FROM h4),
e2 AS (SELECT *, ema_12 - ema_26 AS macd FROM e1),
e3 AS (SELECT *, {_ewm('macd', 9, 166)} AS macd_signal FROM e2)"""


def _hourly(cols: str, source: str = "h4", body: str = _HOURLY) -> str:
    return body + f"\nSELECT crypto_id, candle_time, {cols} FROM {source}"


PCT_CHANGE = _hourly("price_change, price_change_1h, price_change_4h, price_change_24h")
SMA = _hourly("sma_5, sma_15, sma_24, sma_50")
EMA = _hourly("ema_12, ema_26", "e1", _EMA)
MACD = _hourly("macd, macd_signal, macd - macd_signal AS macd_histogram", "e3", _EMA)
SMA_RATIOS = _hourly("sma_ratio_5_15, sma_ratio_5_24, price_to_sma_5, price_to_sma_50")
RSI = _hourly("rsi")
BOLLINGER = _hourly("bb_middle, bb_std, bb_upper, bb_lower, bb_position")
VOLATILITY = _hourly("volatility_5, volatility_24")
VOLUME_FEATURES = _hourly("volume_sma_5, volume_ratio, volume_change")
MOMENTUM = _hourly("momentum_5, momentum_12, momentum_24")
ROC = _hourly("roc_5, roc_12")
ATR = _hourly("atr")
DIRECTION_LABEL = _hourly("next_return, target")

_INPUTS = ("price_change_1h, price_change_4h, price_change_24h, macd, macd_signal, macd - macd_signal, "
           "sma_ratio_5_15, sma_ratio_5_24, price_to_sma_5, price_to_sma_50, rsi, bb_position, volatility_5, "
           "volatility_24, volume_ratio, momentum_5, momentum_12, momentum_24, roc_5, roc_12, atr")

COMPLETE_ROWS = _EMA + f"""
SELECT crypto_id, candle_time, [{_INPUTS}] AS features, target
FROM e3 WHERE target IS NOT NULL AND list_count([{_INPUTS}]) = 21"""

CLASS_DISTRIBUTION = _HOURLY + """
SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM h4 WHERE target IS NOT NULL GROUP BY target ORDER BY target"""

RECENT_N = "WITH" + _MERGED + """
SELECT crypto_id, candle_time, rank, close FROM (
  SELECT crypto_id, candle_time, close, row_number() OVER (PARTITION BY crypto_id ORDER BY candle_time DESC) AS rank
  FROM merged) WHERE rank <= 2000"""

DATASET_SUMMARY = "WITH" + _MERGED + """
SELECT crypto_id, count(*) AS n_rows, min(candle_time) AS first_time, max(candle_time) AS last_time FROM merged GROUP BY crypto_id
UNION ALL
SELECT NULL, count(*), min(candle_time), max(candle_time) FROM merged"""

FEATURE_SINK = COMPLETE_ROWS.replace(
    f"SELECT crypto_id, candle_time, [{_INPUTS}] AS features, target\nFROM e3 WHERE target IS NOT NULL AND list_count([{_INPUTS}]) = 21",
    f"SELECT crypto_id, count(*) AS n_rows, count(*) FILTER (WHERE target IS NOT NULL AND list_count([{_INPUTS}]) = 21) AS n_trainable\nFROM e3 GROUP BY crypto_id")

_SPARSE = "WITH" + _OHLC + """,
s1 AS (SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY crypto_id ORDER BY candle_time), 0) - 1 AS ret,
              coalesce(close - lag(close) OVER (PARTITION BY crypto_id ORDER BY candle_time), 0) AS d
       FROM sparse),
s2 AS (SELECT *,
  ret AS price_change, ret AS price_change_1h,
  close / NULLIF(lag(close, 2) OVER w, 0) - 1 AS price_change_4h,
  close / NULLIF(lag(close, 3) OVER w, 0) - 1 AS price_change_24h,
  CASE WHEN count(close) OVER w3 >= 2 THEN avg(close) OVER w3 END AS sma_5,
  CASE WHEN count(close) OVER w5 >= 3 THEN avg(close) OVER w5 END AS sma_15,
  CASE WHEN count(close) OVER w7 >= 4 THEN avg(close) OVER w7 END AS sma_24,
  coalesce(CASE WHEN count(*) OVER w5 >= 3 THEN 100 * avg(greatest(d, 0)) OVER w5
       / NULLIF(avg(greatest(d, 0)) OVER w5 + avg(greatest(-d, 0)) OVER w5, 0) END, 50) AS rsi,
  coalesce(CASE WHEN count(ret) OVER w3 >= 2 THEN stddev_samp(ret) OVER w3 END, 0.01) AS volatility_5,
  coalesce(CASE WHEN count(ret) OVER w5 >= 3 THEN stddev_samp(ret) OVER w5 END, 0.01) AS volatility_24,
  coalesce(close - lag(close, 2) OVER w, 0) AS momentum_5,
  coalesce(close - lag(close, 4) OVER w, 0) AS momentum_12,
  1.0 AS volume_ratio,
  lead(close) OVER w / NULLIF(close, 0) - 1 AS next_return
  FROM s1
  WINDOW w AS (PARTITION BY crypto_id ORDER BY candle_time),
         w3 AS (PARTITION BY crypto_id ORDER BY candle_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY crypto_id ORDER BY candle_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY crypto_id ORDER BY candle_time ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
s3 AS (SELECT *, sma_5 / NULLIF(sma_15, 0) AS sma_ratio_5_15, sma_5 / NULLIF(sma_24, 0) AS sma_ratio_5_24,
              close / NULLIF(sma_5, 0) AS price_to_sma_5,
              CASE WHEN next_return <= -0.01 THEN -1 WHEN next_return <= 0.01 THEN 0 WHEN next_return > 0.01 THEN 1 END AS target
       FROM s2)"""

SPARSE_SMA_CHANGES = _SPARSE + """
SELECT crypto_id, candle_time, price_change, price_change_1h, price_change_4h, price_change_24h, sma_5, sma_15, sma_24,
       sma_ratio_5_15, sma_ratio_5_24, price_to_sma_5 FROM s3"""

SPARSE_RSI_DEFAULTS = _SPARSE + """
SELECT crypto_id, candle_time, rsi, volatility_5, momentum_5, momentum_12, volume_ratio, target FROM s3"""

# Live profile as plain windows over each asset's valid ticks.
_LIVE = "WITH" + _SEQ + f""",
l1 AS (SELECT *, p - lag(p) OVER ({_W_TICK}) AS d, p / lag(p) OVER ({_W_TICK}) - 1 AS r FROM seq),
l2 AS (SELECT *,
  CASE WHEN n >= 5 THEN avg(p) OVER {_rows(5, _W_TICK)} END AS sma_5,
  CASE WHEN n >= 15 THEN avg(p) OVER {_rows(15, _W_TICK)} END AS sma_15,
  CASE WHEN n >= 24 THEN avg(p) OVER {_rows(24, _W_TICK)} END AS sma_24,
  CASE WHEN n >= 50 THEN avg(p) OVER {_rows(50, _W_TICK)} END AS sma_50_full,
  CASE WHEN n >= 15 THEN CASE WHEN sum(greatest(-d, 0)) OVER {_rows(14, _W_TICK)} = 0 THEN 100.0
       ELSE 100 * avg(greatest(d, 0)) OVER {_rows(14, _W_TICK)}
            / (avg(greatest(d, 0)) OVER {_rows(14, _W_TICK)} + avg(greatest(-d, 0)) OVER {_rows(14, _W_TICK)}) END END AS rsi,
  p - lag(p, 5) OVER ({_W_TICK}) AS momentum_5,
  p - lag(p, 12) OVER ({_W_TICK}) AS momentum_12,
  p - lag(p, 24) OVER ({_W_TICK}) AS m24,
  CASE WHEN n >= 6 THEN stddev_pop(r) OVER {_rows(5, _W_TICK)} END AS volatility_5,
  CASE WHEN n >= 25 THEN stddev_pop(r) OVER {_rows(24, _W_TICK)} END AS volatility_24,
  (p - lag(p) OVER ({_W_TICK})) / lag(p) OVER ({_W_TICK}) AS price_change_1h,
  (p - lag(p, 4) OVER ({_W_TICK})) / lag(p, 4) OVER ({_W_TICK}) AS price_change_4h,
  (p - lag(p, 24) OVER ({_W_TICK})) / lag(p, 24) OVER ({_W_TICK}) AS price_change_24h,
  100 * (p / lag(p, 4) OVER ({_W_TICK}) - 1) AS roc_5,
  100 * (p / lag(p, 11) OVER ({_W_TICK}) - 1) AS roc_12,
  avg(p) OVER {_rows(20, _W_TICK)} AS m20, stddev_pop(p) OVER {_rows(20, _W_TICK)} AS s20,
  max(p) OVER {_rows(20, _W_TICK)} = min(p) OVER {_rows(20, _W_TICK)} AS flat20,
  CASE WHEN n >= 14 THEN avg(abs(d)) OVER {_rows(13, _W_TICK)} ELSE 0.0 END AS atr,
  list(p) OVER {_rows(12, _W_TICK)} AS a12, list(p) OVER {_rows(26, _W_TICK)} AS a26,
  list(p) OVER {_rows(100, _W_TICK)} AS prices,
  CAST(least(n, 100) AS INTEGER) AS data_points,
  lead(p) OVER ({_W_TICK}) / p - 1 AS next_return
  FROM l1),
l3 AS (SELECT *,
  CASE WHEN n >= 50 THEN sma_50_full ELSE sma_24 END AS sma_50,
  CASE WHEN n < 24 THEN momentum_12 WHEN n = 24 THEN NULL ELSE m24 END AS momentum_24,
  CASE WHEN n >= 12 THEN list_sum(list_transform(a12, lambda x, i: x * exp(-(12 - i) / 11.0)))
                         / list_sum(list_transform(a12, lambda x, i: exp(-(12 - i) / 11.0))) ELSE p END AS ema_12,
  CASE WHEN n >= 26 THEN list_sum(list_transform(a26, lambda x, i: x * exp(-(26 - i) / 25.0)))
                         / list_sum(list_transform(a26, lambda x, i: exp(-(26 - i) / 25.0))) ELSE p END AS ema_26,
  CASE WHEN n >= 20 AND NOT flat20 THEN (p - (m20 - 2 * s20)) / (4 * s20) ELSE 0.5 END AS bb_position
  FROM l2),
l4 AS (SELECT *,
  CASE WHEN sma_5 IS NOT NULL AND sma_5 <> 0 AND sma_15 IS NOT NULL AND sma_15 <> 0 THEN sma_5 / sma_15 END AS sma_ratio_5_15,
  CASE WHEN sma_5 IS NOT NULL AND sma_5 <> 0 AND sma_24 IS NOT NULL AND sma_24 <> 0 THEN sma_5 / sma_24 END AS sma_ratio_5_24,
  CASE WHEN sma_5 IS NOT NULL AND sma_5 <> 0 THEN p / sma_5 END AS price_to_sma_5,
  CASE WHEN sma_50 IS NOT NULL AND sma_50 <> 0 THEN p / sma_50 END AS price_to_sma_50,
  CASE WHEN n >= 26 THEN ema_12 - ema_26 ELSE 0.0 END AS macd
  FROM l3)"""


def _live(cols: str) -> str:
    return _LIVE + f"\nSELECT msg_partition, msg_offset, crypto_id, {cols} FROM l4"


PRICE_BUFFER = _live("prices, data_points")
LIVE_SMA = _live("sma_5, sma_15, sma_24, sma_50")
LIVE_SMA_RATIOS = _live("sma_ratio_5_15, sma_ratio_5_24, price_to_sma_5, price_to_sma_50")
LIVE_RSI = _live("rsi")
LIVE_MOMENTUM = _live("momentum_5, momentum_12, momentum_24")
LIVE_VOLATILITY = _live("volatility_5, volatility_24")
LIVE_PRICE_CHANGE = _live("price_change_1h, price_change_4h, price_change_24h")
LIVE_ROC = _live("roc_5, roc_12")
LIVE_EMA = _live("ema_12, ema_26")
LIVE_MACD = _live("macd, 0.8 * macd AS macd_signal, macd - 0.8 * macd AS macd_histogram")
LIVE_BOLLINGER = _live("bb_position")
LIVE_ATR = _live("atr")
TICK_DIRECTION_LABEL = _live("""next_return,
  CASE WHEN next_return <= -0.005 THEN -1 WHEN next_return <= 0.005 THEN 0 WHEN next_return > 0.005 THEN 1 END AS target""")

RSI_GAUGE_BOARD = _LIVE + """,
last AS (SELECT *, row_number() OVER (PARTITION BY crypto_id ORDER BY n DESC) AS k FROM l4)
SELECT crypto_id, fetch_time AS last_fetch_time, p AS price, sma_5, sma_15, rsi,
       CASE WHEN rsi < 30 THEN 'oversold' WHEN rsi < 70 THEN 'neutral' WHEN rsi >= 70 THEN 'overbought' END AS rsi_band
FROM last WHERE k = 1"""

LATEST_GAUGES = _LIVE + """,
last AS (SELECT *, row_number() OVER (PARTITION BY crypto_id ORDER BY n DESC) AS k,
                count(*) OVER (PARTITION BY crypto_id) AS total FROM l4)
SELECT crypto_id, p AS price, rsi, CAST(least(total, 100) AS INTEGER) AS buffer_size FROM last WHERE k = 1"""

_POINTS = """
pts AS (SELECT DISTINCT point_time, measurement, crypto_id, field_name, num_value, text_value FROM price_points)"""

WINDOW_MEAN = "WITH" + _POINTS + """
SELECT crypto_id, field_name, time_bucket(INTERVAL 5 MINUTE, point_time) + INTERVAL 5 MINUTE AS window_end,
       avg(num_value) AS mean_value, count(*) AS n_values
FROM pts WHERE measurement = 'crypto_price' AND field_name IN ('price', 'sma_5', 'sma_15', 'rsi') AND num_value IS NOT NULL
GROUP BY 1, 2, 3"""

LAST_VALUE = "WITH" + _POINTS + """,
f AS (SELECT * FROM pts WHERE measurement = 'crypto_price' AND num_value IS NOT NULL
      AND point_time >= TIMESTAMPTZ '2026-03-30 23:00:00+00' AND point_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'),
r AS (SELECT crypto_id, max(point_time) AS rsi_time, arg_max(num_value, point_time) AS rsi FROM f WHERE field_name = 'rsi' GROUP BY 1),
p AS (SELECT crypto_id, max(point_time) AS prediction_time, arg_max(num_value, point_time) AS prediction
      FROM f WHERE field_name = 'prediction' GROUP BY 1)
SELECT coalesce(r.crypto_id, p.crypto_id) AS crypto_id, rsi_time, rsi, prediction_time, prediction
FROM r FULL OUTER JOIN p ON r.crypto_id = p.crypto_id"""

THRESHOLD_BAND = "WITH" + _POINTS + """
SELECT point_time, measurement, crypto_id, num_value AS rsi,
       CASE WHEN num_value < 30 THEN 0 WHEN num_value < 70 THEN 1 ELSE 2 END AS band3,
       CASE WHEN num_value < 30 THEN 0 WHEN num_value < 50 THEN 1 WHEN num_value < 70 THEN 2 ELSE 3 END AS band4
FROM pts WHERE field_name = 'rsi' AND num_value IS NOT NULL"""

_NUM_FIELDS = ["price", "market_cap", "volume_24h", "change_24h", "sma_5", "sma_15", "rsi", "volatility_5",
               "momentum_5", "prediction", "prediction_confidence"]
_TEXT_FIELDS = ["prediction_label", "model_variant"]

_PIVOT = "WITH" + _POINTS + """,
wide AS (SELECT point_time, crypto_id, """ + ",\n  ".join(
    [f"arg_max(num_value, CASE WHEN measurement = 'crypto_price' THEN 2 ELSE 1 END) FILTER (WHERE field_name = '{f}') AS {f}"
     for f in _NUM_FIELDS]
    + [f"arg_max(text_value, CASE WHEN measurement = 'crypto_price' THEN 2 ELSE 1 END) FILTER (WHERE field_name = '{f}') AS {f}"
       for f in _TEXT_FIELDS]) + """
  FROM pts WHERE field_name IN (""" + ", ".join(f"'{f}'" for f in _NUM_FIELDS + _TEXT_FIELDS) + """)
  GROUP BY 1, 2)"""

POINTS_PIVOT = _PIVOT + "\nSELECT * FROM wide"

POINT_SCAN = "WITH" + _POINTS + """
SELECT * FROM pts WHERE point_time >= TIMESTAMPTZ '2026-03-30 23:00:00+00' AND point_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'"""

DIRECTION_NAME = "WITH" + _POINTS + """
SELECT point_time, measurement, crypto_id, num_value AS prediction,
       CASE num_value WHEN -1 THEN 'DOWN' WHEN 0 THEN 'NEUTRAL' WHEN 1 THEN 'UP' ELSE 'UNKNOWN' END AS label,
       CASE num_value WHEN -1 THEN 'DOWN' WHEN 0 THEN 'NEUTRAL' WHEN 1 THEN 'UP' ELSE 'NEUTRAL' END AS label_ab
FROM pts WHERE field_name = 'prediction'"""

PREDICTION_COUNTS = """
WITH s AS (SELECT * FROM scoring_log WHERE outcome = 'scored' AND prediction_label IS NOT NULL)
SELECT 'asset' AS level, prediction_label, crypto_id, count(*) AS n, count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY prediction_label, crypto_id
UNION ALL
SELECT 'label', prediction_label, NULL, count(*), count(*) / (SELECT count(*) FROM s) FROM s GROUP BY prediction_label"""

LATENCY_HISTOGRAM = """
SELECT le, bucket_count, latency_sum, latency_count FROM (
  SELECT unnest([
    {'le': '0.01', 'bucket_count': count(*) FILTER (WHERE latency_s <= 0.01)},
    {'le': '0.025', 'bucket_count': count(*) FILTER (WHERE latency_s <= 0.025)},
    {'le': '0.05', 'bucket_count': count(*) FILTER (WHERE latency_s <= 0.05)},
    {'le': '0.1', 'bucket_count': count(*) FILTER (WHERE latency_s <= 0.1)},
    {'le': '0.25', 'bucket_count': count(*) FILTER (WHERE latency_s <= 0.25)},
    {'le': '0.5', 'bucket_count': count(*) FILTER (WHERE latency_s <= 0.5)},
    {'le': '1', 'bucket_count': count(*) FILTER (WHERE latency_s <= 1)},
    {'le': '+Inf', 'bucket_count': count(*)}], recursive := true),
    coalesce(sum(latency_s), 0) AS latency_sum, count(*) AS latency_count
  FROM scoring_log)"""

LATENCY_MEAN = """
WITH e AS (SELECT DISTINCT time_bucket(INTERVAL 15 SECOND, processed_at) + INTERVAL 15 SECOND * k AS sample_time
           FROM scoring_log, range(1, 21) AS t(k))
SELECT e.sample_time, count(*) AS n, avg(l.latency_s) AS mean_latency,
       CASE WHEN avg(l.latency_s) < 0.05 THEN 0 WHEN avg(l.latency_s) < 0.1 THEN 1 ELSE 2 END AS band
FROM e JOIN scoring_log l ON l.processed_at >= e.sample_time - INTERVAL 5 MINUTE AND l.processed_at < e.sample_time
GROUP BY e.sample_time"""

AB_COUNTS = """
WITH s AS (SELECT * FROM scoring_log WHERE outcome = 'scored' AND model_variant IS NOT NULL)
SELECT 'variant' AS level, model_variant, NULL AS prediction_label, count(*) AS n FROM s GROUP BY model_variant
UNION ALL
SELECT 'variant_label', model_variant, prediction_label, count(*) FROM s GROUP BY model_variant, prediction_label"""

AB_RATIO = """
WITH c AS (SELECT count(*) FILTER (WHERE model_variant = 'champion') AS champion,
                  count(*) FILTER (WHERE model_variant = 'challenger') AS challenger
           FROM scoring_log WHERE outcome = 'scored')
SELECT 'champion' AS variant, champion AS n, coalesce(champion / NULLIF(champion + challenger, 0), 0) AS share FROM c
UNION ALL SELECT 'challenger', challenger, coalesce(challenger / NULLIF(champion + challenger, 0), 0) FROM c
UNION ALL SELECT 'total', champion + challenger, CASE WHEN champion + challenger > 0 THEN 1.0 ELSE 0.0 END FROM c"""

_PAIRS = _PIVOT + """,
priced AS (SELECT *, lead(price) OVER (PARTITION BY crypto_id ORDER BY point_time) / NULLIF(price, 0) - 1 AS r
           FROM wide WHERE price IS NOT NULL),
pairs AS (SELECT CASE WHEN r <= -0.005 THEN -1 WHEN r <= 0.005 THEN 0 WHEN r > 0.005 THEN 1 END AS actual,
                 CAST(prediction AS INTEGER) AS predicted, model_variant
          FROM priced WHERE prediction IS NOT NULL AND r IS NOT NULL),
classes AS (SELECT actual AS cls FROM pairs UNION SELECT predicted FROM pairs),
pc AS (SELECT cls,
              (SELECT count(*) FROM pairs WHERE actual = cls AND predicted = cls) AS tp,
              (SELECT count(*) FROM pairs WHERE predicted = cls) AS pred,
              (SELECT count(*) FROM pairs WHERE actual = cls) AS real
       FROM classes),
pm AS (SELECT *, coalesce(tp / NULLIF(pred, 0), 0) AS precision, coalesce(tp / NULLIF(real, 0), 0) AS recall FROM pc),
pf AS (SELECT *, coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM pm)"""

CLASSIFICATION_METRICS = _PAIRS + """
SELECT sum(tp) / sum(real) AS accuracy, sum(precision * real) / sum(real) AS precision_weighted,
       sum(recall * real) / sum(real) AS recall_weighted, sum(f1 * real) / sum(real) AS f1_weighted,
       CAST(sum(real) AS BIGINT) AS n
FROM pf"""

CLASS_REPORT = _PAIRS + """
SELECT CAST(cls AS VARCHAR) AS label, precision, recall, f1, real AS support FROM pf
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(real), sum(real) FROM pf
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(real) FROM pf
UNION ALL SELECT 'weighted avg', sum(precision * real) / sum(real), sum(recall * real) / sum(real),
                 sum(f1 * real) / sum(real), sum(real) FROM pf"""

CHALLENGER_PROMOTION = _PAIRS + """,
v AS (SELECT model_variant, count(*) AS n_scored, count(*) FILTER (WHERE actual = predicted) AS n_correct,
             count(*) FILTER (WHERE actual = predicted) / NULLIF(count(*), 0) AS accuracy
      FROM pairs WHERE model_variant IS NOT NULL GROUP BY model_variant)
SELECT model_variant, n_scored, n_correct, accuracy,
       coalesce((SELECT accuracy FROM v WHERE model_variant = 'challenger')
                > (SELECT accuracy FROM v WHERE model_variant = 'champion'), false) AS promote
FROM v"""

TICK_STREAM_DECODE = "WITH" + _TICKS + """
SELECT msg_partition, msg_offset, msg_key, crypto_id, symbol, price_usd, market_cap, volume_24h, change_24h_percent,
       last_updated, fetch_time, broker_time
FROM ticks"""

MESSAGE_COUNTS_STREAM = "WITH" + _TICKS + """
SELECT crypto_id, count(*) AS n_ticks, max(fetch_time) AS last_fetch_time FROM valid GROUP BY crypto_id"""

LATENCY_MEAN_STREAM = LATENCY_MEAN.replace(""",
       CASE WHEN avg(l.latency_s) < 0.05 THEN 0 WHEN avg(l.latency_s) < 0.1 THEN 1 ELSE 2 END AS band""", "")

PRICE_WINDOW_STREAM = "WITH" + _TICKS + """
SELECT crypto_id, time_bucket(INTERVAL 1 MINUTE, fetch_time) AS window_start, avg(price_usd) AS mean_price,
       count(*) AS n_ticks, arg_min(price_usd, (fetch_time, msg_offset, msg_partition)) AS open,
       arg_max(price_usd, (fetch_time, msg_offset, msg_partition)) AS close
FROM valid WHERE fetch_time IS NOT NULL GROUP BY 1, 2"""

AB_ROUTE = "WITH" + _SEQ + """
SELECT msg_partition, msg_offset, crypto_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || msg_partition || ':' || msg_offset), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
            THEN 'champion' ELSE 'challenger' END AS model_variant
FROM seq WHERE n >= 25"""

POINT_SINK = _LIVE + """,
f AS (SELECT fetch_time AS point_time, crypto_id, msg_offset, msg_partition, unnest([
        {'field_name': 'price', 'value': p},
        {'field_name': 'market_cap', 'value': coalesce(market_cap, 0)},
        {'field_name': 'volume_24h', 'value': coalesce(volume_24h, 0)},
        {'field_name': 'change_24h', 'value': coalesce(change_24h_percent, 0)},
        {'field_name': 'sma_5', 'value': sma_5}, {'field_name': 'sma_15', 'value': sma_15},
        {'field_name': 'rsi', 'value': rsi}, {'field_name': 'volatility_5', 'value': volatility_5},
        {'field_name': 'momentum_5', 'value': momentum_5}], recursive := true)
      FROM l4)
SELECT point_time, crypto_id, msg_offset, msg_partition, field_name, value FROM f WHERE value IS NOT NULL"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every job whose result SQL can state."""
    return {
        
        
        
        
        "pct_change": PCT_CHANGE, "sma": SMA, "ema": EMA, "macd": MACD, "sma_ratios": SMA_RATIOS, "rsi": RSI,
        "bollinger": BOLLINGER, "volatility": VOLATILITY, "volume_features": VOLUME_FEATURES,
        "momentum": MOMENTUM, "roc": ROC, "atr": ATR, "direction_label": DIRECTION_LABEL,
        "complete_rows": COMPLETE_ROWS, "class_distribution": CLASS_DISTRIBUTION, "recent_n": RECENT_N,
        "dataset_summary": DATASET_SUMMARY, "feature_sink": FEATURE_SINK,
        "sparse_sma_changes": SPARSE_SMA_CHANGES, "sparse_rsi_defaults": SPARSE_RSI_DEFAULTS,
        "price_buffer": PRICE_BUFFER, "live_sma": LIVE_SMA, "live_sma_ratios": LIVE_SMA_RATIOS,
        "live_rsi": LIVE_RSI, "live_momentum": LIVE_MOMENTUM, "live_volatility": LIVE_VOLATILITY,
        "live_price_change": LIVE_PRICE_CHANGE, "live_roc": LIVE_ROC, "live_ema": LIVE_EMA,
        "live_macd": LIVE_MACD, "live_bollinger": LIVE_BOLLINGER, "live_atr": LIVE_ATR,
        "tick_direction_label": TICK_DIRECTION_LABEL, "rsi_gauge_board": RSI_GAUGE_BOARD,
        "latest_gauges": LATEST_GAUGES, "window_mean": WINDOW_MEAN, "last_value": LAST_VALUE,
        "threshold_band": THRESHOLD_BAND, "points_pivot": POINTS_PIVOT, "point_scan": POINT_SCAN,
        "direction_name": DIRECTION_NAME, "prediction_counts": PREDICTION_COUNTS,
        "latency_histogram": LATENCY_HISTOGRAM, "latency_mean": LATENCY_MEAN, "ab_counts": AB_COUNTS,
        "ab_ratio": AB_RATIO, "classification_metrics": CLASSIFICATION_METRICS, "class_report": CLASS_REPORT,
        "challenger_promotion": CHALLENGER_PROMOTION,
        
        "ab_route": AB_ROUTE,
    }
