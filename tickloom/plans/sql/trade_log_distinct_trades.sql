-- Distinct trades of the appended log with first log time, repeat count and first P&L.
WITH typed AS (
  SELECT log_row_id, logged_at, ticker,
         CAST(try_strptime(trim(trade_date), '%Y-%m-%d') AS DATE) AS trade_date,
         trim(action) AS action,
         TRY_CAST(trim(shares) AS BIGINT) AS shares,
         TRY_CAST(trim(price) AS DOUBLE) AS price,
         CASE WHEN trim(replace(coalesce(pnl, ''), ',', '')) = '' THEN 0.0
              ELSE TRY_CAST(trim(replace(pnl, ',', '')) AS DOUBLE) END AS pnl
  FROM trade_log
)
SELECT ticker, trade_date, action, shares, price,
       min(logged_at) AS first_logged_at, count(*) AS times_logged,
       arg_min_null(pnl, (logged_at, log_row_id)) AS pnl
FROM typed GROUP BY ticker, trade_date, action, shares, price
