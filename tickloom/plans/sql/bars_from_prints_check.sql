-- Feed bars against daily bars built from valid prints, on the days prints cover.
WITH bars AS (
  SELECT ticker, ts, close, volume FROM (
    SELECT ticker, ts,
           CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close,
           volume,
           row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM daily_bars) d
  WHERE rn = 1 AND close IS NOT NULL AND volume IS NOT NULL
), p AS (
  SELECT DISTINCT print_id, ticker, ts, price, size FROM trade_prints
  WHERE (sale_condition IS NULL OR sale_condition <> 'cancelled') AND price > 0 AND size > 0
), pb AS (
  SELECT ticker, CAST(date_trunc('day', ts) AS TIMESTAMP) AS ts,
         arg_max(price, (ts, print_id)) AS print_close, CAST(sum(size) AS BIGINT) AS print_volume
  FROM p GROUP BY 1, 2
), days AS (SELECT DISTINCT ts FROM pb),
fb AS (SELECT b.ticker, b.ts, b.close AS feed_close, b.volume AS feed_volume FROM bars b JOIN days d ON b.ts = d.ts)
SELECT coalesce(fb.ticker, pb.ticker) AS ticker, coalesce(fb.ts, pb.ts) AS ts,
       fb.ticker IS NOT NULL AS in_feed, pb.ticker IS NOT NULL AS in_prints,
       fb.feed_close, pb.print_close, fb.feed_volume, pb.print_volume,
       pb.print_close / NULLIF(fb.feed_close, 0) - 1 AS close_diff
FROM fb FULL OUTER JOIN pb ON fb.ticker = pb.ticker AND fb.ts = pb.ts
