-- 14-bar RSI from plain rolling means of gains and losses.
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
  SELECT ticker, ts, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) AS d FROM bars
), means AS (
  SELECT ticker, ts, count(*) OVER w AS n,
         avg(greatest(d, 0)) OVER w AS g, avg(greatest(-d, 0)) OVER w AS l
  FROM chg WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, ts,
       CASE WHEN n < 14 THEN NULL
            WHEN l = 0 THEN CASE WHEN g > 0 THEN 100.0 END
            ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM means
