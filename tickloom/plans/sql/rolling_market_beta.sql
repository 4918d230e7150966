WITH latest AS (
    SELECT ticker, ts, max_by({'close': close, 'volume': volume}, {'at': fetched_at, 'id': fetch_id}) AS d
    FROM daily_bars GROUP BY ticker, ts
), bars AS (
    SELECT ticker, ts, d.close AS close FROM latest
    WHERE d.close IS NOT NULL AND d.close::VARCHAR <> 'nan' AND d.volume IS NOT NULL
), own AS (
    SELECT ticker, ts, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) - 1 AS r FROM bars
), both_returns AS (
    SELECT ticker, ts, r, avg(r) OVER (PARTITION BY ts) AS b FROM own
), framed AS (
    SELECT ticker, ts, b, count(r) OVER y AS n, min(b) OVER y < max(b) OVER y AS b_varies, min(r) OVER y < max(r) OVER y AS r_varies,
           covar_pop(r, b) OVER y AS rb, var_pop(r) OVER y AS rr, var_pop(b) OVER y AS bb
    FROM both_returns WINDOW y AS (PARTITION BY ticker ORDER BY ts ROWS 251 PRECEDING)
)
SELECT ticker, ts, b AS market_return,
       CASE WHEN n = 252 AND b_varies THEN rb / bb END AS beta,
       CASE WHEN n = 252 AND b_varies AND r_varies THEN rb * rb / (rr * bb) END AS r_squared
FROM framed
