-- Days a ticker was oversold on simple RSI while its 20-bar average was above its 50-bar one.
WITH bars AS (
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
),
chg AS (
  SELECT ticker, ts, close, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) AS d FROM bars
), ind AS (
  SELECT ticker, ts, close,
         count(*) OVER w14 AS n14,
         avg(greatest(d, 0)) OVER w14 AS g, avg(greatest(-d, 0)) OVER w14 AS l,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
  FROM chg
  WINDOW w14 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), sig AS (
  SELECT ticker, ts, close, sma_20, sma_50,
         CASE WHEN n14 < 14 THEN NULL
              WHEN l = 0 THEN CASE WHEN g > 0 THEN 100.0 END
              ELSE 100 - 100 / (1 + g / l) END AS rsi
  FROM ind
)
SELECT ticker, ts, close, rsi, sma_20, sma_50 FROM sig
WHERE round(rsi, 8) < 30 AND round(sma_20, 8) > round(sma_50, 8)
