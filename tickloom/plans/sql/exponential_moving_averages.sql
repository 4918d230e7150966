-- 12- and 26-bar exponential averages seeded with the first close, by recursion over rows.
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
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS i FROM bars
),
rec(ticker, i, ts, y12, y26) AS (
  SELECT ticker, i, ts, close, close FROM ordered WHERE i = 1
  UNION ALL
  SELECT o.ticker, o.i, o.ts, (1 - 2 / 13.0) * r.y12 + (2 / 13.0) * o.close, (1 - 2 / 27.0) * r.y26 + (2 / 27.0) * o.close
  FROM rec r JOIN ordered o ON o.ticker = r.ticker AND o.i = r.i + 1
)
SELECT ticker, ts, CASE WHEN i >= 12 THEN y12 END AS ema_12, CASE WHEN i >= 26 THEN y26 END AS ema_26 FROM rec
