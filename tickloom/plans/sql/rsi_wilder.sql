-- 14-bar Wilder RSI: gains and losses smoothed with 1/14 from a zero seed, by recursion over rows.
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
chg AS (SELECT ticker, i, ts, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) AS d FROM ordered),
rec(ticker, i, ts, g, l) AS (
  SELECT ticker, i, ts, (1 / 14.0) * greatest(d, 0), (1 / 14.0) * greatest(-d, 0) FROM chg WHERE i = 1
  UNION ALL
  SELECT c.ticker, c.i, c.ts, (1 - 1 / 14.0) * r.g + (1 / 14.0) * greatest(c.d, 0), (1 - 1 / 14.0) * r.l + (1 / 14.0) * greatest(-c.d, 0)
  FROM rec r JOIN chg c ON c.ticker = r.ticker AND c.i = r.i + 1
)
SELECT ticker, ts, CASE WHEN i < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi FROM rec
