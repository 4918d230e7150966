-- Runs of at least five valid prints of a ticker that follow each other within five seconds.
WITH p AS (
    SELECT DISTINCT print_id, ticker, ts, price, size FROM trade_prints
    WHERE sale_condition IS DISTINCT FROM 'cancelled' AND price > 0 AND size > 0
), gaps AS (
    SELECT *, coalesce(date_diff('microsecond', lag(ts) OVER w, ts) > 5000000, true) AS opens FROM p
    WINDOW w AS (PARTITION BY ticker ORDER BY ts, print_id)
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ticker ORDER BY ts, print_id ROWS UNBOUNDED PRECEDING) AS run FROM gaps
)
SELECT ticker, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_prints, sum(size)::BIGINT AS volume,
       arg_min(price, {'ts': ts, 'id': print_id}) AS first_price, arg_max(price, {'ts': ts, 'id': print_id}) AS last_price,
       arg_max(price, {'ts': ts, 'id': print_id}) / arg_min(price, {'ts': ts, 'id': print_id}) - 1 AS price_change
FROM runs GROUP BY ticker, run HAVING count(*) >= 5
