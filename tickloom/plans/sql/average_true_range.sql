-- 14-bar ATR with Wilder smoothing over the bars that have high and low, by recursion.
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
valid AS (
  SELECT ticker, ts, high, low, close,
         row_number() OVER (PARTITION BY ticker ORDER BY ts) AS s,
         lag(close) OVER (PARTITION BY ticker ORDER BY ts) AS pc
  FROM bars WHERE high IS NOT NULL AND low IS NOT NULL
), tr AS (
  SELECT ticker, ts, s,
         CASE WHEN s = 1 THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
         sum(CASE WHEN s = 1 THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END)
           OVER (PARTITION BY ticker ORDER BY ts ROWS UNBOUNDED PRECEDING) AS tot
  FROM valid
), rec(ticker, s, ts, y) AS (
  SELECT ticker, s, ts, CASE WHEN s = 14 THEN tot / 14.0 ELSE 0.0 END FROM tr WHERE s = 1
  UNION ALL
  SELECT t.ticker, t.s, t.ts,
         CASE WHEN t.s < 14 THEN 0.0 WHEN t.s = 14 THEN t.tot / 14.0 ELSE (13 * r.y + t.tr) / 14.0 END
  FROM rec r JOIN tr t ON t.ticker = r.ticker AND t.s = r.s + 1
)
SELECT b.ticker, b.ts, r.y AS atr FROM bars b LEFT JOIN rec r ON r.ticker = b.ticker AND r.ts = b.ts
