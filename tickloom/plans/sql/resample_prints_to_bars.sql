-- One-minute OHLCV bars from valid prints, open/close by (ts, print_id).
WITH p AS (
  SELECT DISTINCT print_id, ticker, ts, price, size FROM trade_prints
  WHERE (sale_condition IS NULL OR sale_condition <> 'cancelled') AND price > 0 AND size > 0
)
SELECT ticker, time_bucket(INTERVAL 1 MINUTE, ts) AS ts,
       arg_min(price, (ts, print_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, print_id)) AS close, CAST(sum(size) AS BIGINT) AS volume,
       count(*) AS n_prints, sum(price * size) / sum(size) AS vwap
FROM p GROUP BY 1, 2
