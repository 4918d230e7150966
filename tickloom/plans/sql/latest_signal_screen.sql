-- Latest multi-factor signal and position size of every listed watch-list ticker.
WITH RECURSIVE bars AS (
  SELECT ticker, ts, open, high, low, close, volume FROM (
    SELECT ticker, ts,
           CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS open,
           CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS high,
           CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS low,
           CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close,
           volume,
           row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM daily_bars) d
  WHERE rn = 1 AND close IS NOT NULL AND volume IS NOT NULL
), chg AS (
  SELECT ticker, ts, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS i,
         coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) AS d
  FROM bars
), rec(ticker, i, ts, g, l) AS (
  SELECT ticker, i, ts, (1 / 14.0) * greatest(d, 0), (1 / 14.0) * greatest(-d, 0) FROM chg WHERE i = 1
  UNION ALL
  SELECT c.ticker, c.i, c.ts, (1 - 1 / 14.0) * r.g + (1 / 14.0) * greatest(c.d, 0), (1 - 1 / 14.0) * r.l + (1 / 14.0) * greatest(-c.d, 0)
  FROM rec r JOIN chg c ON c.ticker = r.ticker AND c.i = r.i + 1
), rsi AS (
  SELECT ticker, ts, CASE WHEN i < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi FROM rec
), win AS (
  SELECT ticker, ts, close,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS bb_upper,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS bb_lower,
         CASE WHEN count((high + low + close) / 3) OVER w20 = 20
              THEN sum((high + low + close) / 3 * volume) OVER w20 / NULLIF(sum(volume) OVER w20, 0) END AS vwap,
         close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) - 1 AS r1
  FROM bars
  WINDOW w20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), vol AS (
  SELECT *, CASE WHEN count(r1) OVER w = 20 THEN stddev_samp(r1) OVER w * sqrt(252) END AS volatility
  FROM win WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), ind AS (
  SELECT v.ticker, v.ts, v.close, r.rsi, v.sma_20, v.sma_50, v.bb_upper, v.bb_lower, v.vwap, v.volatility,
         coalesce(v.close > round(v.vwap, 8), false) AS above
  FROM vol v JOIN rsi r ON r.ticker = v.ticker AND r.ts = v.ts
), sig AS (
SELECT ticker, ts, close, rsi, sma_20, sma_50, bb_upper, bb_lower, vwap, volatility,
       CASE WHEN coalesce((round(rsi, 8) < 30 OR close < round(bb_lower, 8)) AND round(sma_20, 8) > round(sma_50, 8) AND above, false) THEN 1
            WHEN coalesce((round(rsi, 8) > 70 OR close > round(bb_upper, 8)) AND round(sma_20, 8) < round(sma_50, 8) AND NOT above, false) THEN -1
            ELSE 0 END AS signal
FROM ind
), sized AS (
  SELECT *,
         CAST(CASE WHEN abs(signal) < 0.1 THEN 0
                   ELSE greatest(floor(200000.0 * abs(signal)
                        * (CASE WHEN volatility IS NULL THEN 1.0 ELSE least(1.0, 0.15 / greatest(volatility, 0.05)) END)
                        / (close * 1.001)), 0) END AS BIGINT) AS shares
  FROM sig
), last AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS k FROM sized
)
SELECT l.ticker, l.ts, l.close, l.rsi, l.sma_20, l.sma_50, l.vwap, l.signal, l.shares
FROM last l JOIN instruments i ON i.ticker = l.ticker
WHERE l.k = 1 AND i.in_universe AND (i.delisted_on IS NULL OR CAST(i.delisted_on AS TIMESTAMP) > l.ts)
