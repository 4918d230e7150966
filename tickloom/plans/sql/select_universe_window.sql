-- Watch-list bars over the six months ending at the latest feed day, complete bars only.
WITH as_of_day AS (SELECT max(ts) AS t FROM daily_bars),
latest AS (
  SELECT ticker, ts,
         CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close,
         volume,
         row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM daily_bars
)
SELECT l.ticker, l.ts, l.open, l.high, l.low, l.close, l.volume
FROM latest l, as_of_day
WHERE l.rn = 1
  AND l.ts > as_of_day.t - INTERVAL 6 MONTH AND l.ts <= as_of_day.t
  AND l.ticker IN (SELECT ticker FROM instruments WHERE in_universe)
  AND l.open IS NOT NULL AND l.high IS NOT NULL AND l.low IS NOT NULL
  AND l.close IS NOT NULL AND l.volume IS NOT NULL
