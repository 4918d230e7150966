-- Running compounded growth of close-to-close returns and its drawdown from the running peak.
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
r AS (SELECT ticker, ts, close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) - 1 AS r FROM bars),
g AS (
  SELECT ticker, ts, product(1 + r) OVER (PARTITION BY ticker ORDER BY ts ROWS UNBOUNDED PRECEDING) AS growth
  FROM r WHERE r IS NOT NULL
)
SELECT ticker, ts, growth,
       (growth - max(growth) OVER (PARTITION BY ticker ORDER BY ts ROWS UNBOUNDED PRECEDING))
         / max(growth) OVER (PARTITION BY ticker ORDER BY ts ROWS UNBOUNDED PRECEDING) AS drawdown
FROM g
