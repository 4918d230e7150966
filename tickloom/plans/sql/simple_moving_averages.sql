-- 20- and 50-bar simple moving averages, NULL until the frame is full.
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
)
SELECT ticker, ts,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
FROM bars
WINDOW w20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
