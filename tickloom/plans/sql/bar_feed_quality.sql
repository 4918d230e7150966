-- Per-ticker delivery statistics of the bar feed.
WITH per_bar AS (
  SELECT ticker, ts, count(*) AS n_rows,
         count(DISTINCT (coalesce(CAST(open AS VARCHAR), '~'), coalesce(CAST(high AS VARCHAR), '~'),
                         coalesce(CAST(low AS VARCHAR), '~'), coalesce(CAST(close AS VARCHAR), '~'),
                         coalesce(CAST(volume AS VARCHAR), '~'))) AS n_versions,
         min(fetched_at) AS first_fetch,
         arg_max(CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END, (fetched_at, fetch_id)) AS o,
         arg_max(CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END, (fetched_at, fetch_id)) AS h,
         arg_max(CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END, (fetched_at, fetch_id)) AS l,
         arg_max(CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END, (fetched_at, fetch_id)) AS c,
         arg_max(volume, (fetched_at, fetch_id)) AS v,
         max((fetched_at, fetch_id)) AS k
  FROM daily_bars GROUP BY ticker, ts
), latest AS (
  SELECT d.ticker, d.ts,
         CASE WHEN CAST(d.open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE d.open END AS o,
         CASE WHEN CAST(d.high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE d.high END AS h,
         CASE WHEN CAST(d.low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE d.low END AS l,
         CASE WHEN CAST(d.close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE d.close END AS c,
         d.volume AS v,
         row_number() OVER (PARTITION BY d.ticker, d.ts ORDER BY d.fetched_at DESC, d.fetch_id DESC) AS rn
  FROM daily_bars d
), joined AS (
  SELECT p.ticker, p.ts, p.n_rows, p.n_versions, p.first_fetch, x.o, x.h, x.l, x.c, x.v
  FROM per_bar p JOIN latest x ON p.ticker = x.ticker AND p.ts = x.ts AND x.rn = 1
)
SELECT ticker,
       CAST(sum(n_rows) AS BIGINT) AS n_rows,
       count(*) AS n_bars,
       CAST(sum(n_rows) - count(*) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE n_versions > 1) AS n_revised,
       count(*) FILTER (WHERE first_fetch > ts + INTERVAL 7 DAY) AS n_late,
       count(*) FILTER (WHERE c IS NULL) AS n_missing_close,
       count(*) FILTER (WHERE v IS NULL) AS n_missing_volume,
       count(*) FILTER (WHERE o IS NULL OR h IS NULL OR l IS NULL) AS n_missing_ohl,
       count(*) FILTER (WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
                         AND (h < greatest(o, c, l) OR l > least(o, c, h))) AS n_inconsistent,
       count(*) FILTER (WHERE v = 0) AS n_zero_volume
FROM joined GROUP BY ticker
