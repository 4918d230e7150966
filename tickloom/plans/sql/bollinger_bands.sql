-- 20-bar Bollinger bands at two population deviations and width over the close.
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
b AS (
  SELECT ticker, ts, close,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_pop(close) OVER w END AS bb_upper,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_pop(close) OVER w END AS bb_lower
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT ticker, ts, bb_upper, bb_lower, (bb_upper - bb_lower) / NULLIF(close, 0) AS bb_width FROM b
