-- Per-ticker return, Sharpe ratio, drawdown, win rate, sells and final value of the risk-managed backtest.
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
), chg AS (
  SELECT ticker, ts, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS i,
         coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) AS d
  FROM bars
), rec(ticker, i, ts, g, l) AS (
  SELECT ticker, i, ts, (1 / 14.0) * greatest(d, 0), (1 / 14.0) * greatest(-d, 0) FROM chg WHERE i = 1
  UNION ALL
  SELECT c.ticker, c.i, c.ts, (1 - 1 / 14.0) * r.g + (1 / 14.0) * greatest(c.d, 0), (1 - 1 / 14.0) * r.l + (1 / 14.0) * greatest(-c.d, 0)
  FROM rec r JOIN chg c ON c.ticker = r.ticker AND c.i = r.i + 1
), rsi AS (
  SELECT ticker, ts, CASE WHEN i < 14 THEN NULL WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END AS rsi FROM rec
), win AS (
  SELECT ticker, ts, close,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 + 2 * stddev_pop(close) OVER w20 END AS bb_upper,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 - 2 * stddev_pop(close) OVER w20 END AS bb_lower,
         CASE WHEN count((high + low + close) / 3) OVER w20 = 20
              THEN sum((high + low + close) / 3 * volume) OVER w20 / NULLIF(sum(volume) OVER w20, 0) END AS vwap,
         close / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) - 1 AS r1
  FROM bars
  WINDOW w20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), vol AS (
  SELECT *, CASE WHEN count(r1) OVER w = 20 THEN stddev_samp(r1) OVER w * sqrt(252) END AS volatility
  FROM win WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), ind AS (
  SELECT v.ticker, v.ts, v.close, r.rsi, v.sma_20, v.sma_50, v.bb_upper, v.bb_lower, v.vwap, v.volatility,
         coalesce(v.close > round(v.vwap, 8), false) AS above
  FROM vol v JOIN rsi r ON r.ticker = v.ticker AND r.ts = v.ts
), sig AS (
SELECT ticker, ts, close, rsi, sma_20, sma_50, bb_upper, bb_lower, vwap, volatility,
       CASE WHEN coalesce((round(rsi, 8) < 30 OR close < round(bb_lower, 8)) AND round(sma_20, 8) > round(sma_50, 8) AND above, false) THEN 1
            WHEN coalesce((round(rsi, 8) > 70 OR close > round(bb_upper, 8)) AND round(sma_20, 8) < round(sma_50, 8) AND NOT above, false) THEN -1
            ELSE 0 END AS signal
FROM ind
), step AS (
  SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS i,
         signal = 1 AS enter,
         coalesce(round(rsi, 8) > 70 OR round(sma_20, 8) < round(sma_50, 8), false) AS leave
  FROM sig
), walk(ticker, i, ts, close, cash, shares, entry, seq, sold, sell_qty, sell_pnl, bought) AS (
  SELECT ticker, i, ts, close,
         CASE WHEN enter AND close > 0 AND floor(1000000.0 * 0.2 / close) > 0 THEN 1000000.0 - floor(1000000.0 * 0.2 / close) * close ELSE 1000000.0 END,
         CASE WHEN enter AND close > 0 AND floor(1000000.0 * 0.2 / close) > 0 THEN CAST(floor(1000000.0 * 0.2 / close) AS BIGINT) ELSE 0 END,
         CASE WHEN enter AND close > 0 AND floor(1000000.0 * 0.2 / close) > 0 THEN close ELSE 0.0 END,
         CASE WHEN enter AND close > 0 AND floor(1000000.0 * 0.2 / close) > 0 THEN 1 ELSE 0 END,
         false, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
         CASE WHEN enter AND close > 0 AND floor(1000000.0 * 0.2 / close) > 0 THEN CAST(floor(1000000.0 * 0.2 / close) AS BIGINT) END
  FROM step WHERE i = 1
  UNION ALL
  SELECT s.ticker, s.i, s.ts, s.close,
         x.cash1 - CASE WHEN x.buy THEN x.q * s.close ELSE 0 END,
         CASE WHEN x.buy THEN CAST(x.q AS BIGINT) ELSE x.shares1 END,
         CASE WHEN x.buy THEN s.close ELSE w.entry END,
         w.seq + CASE WHEN x.sell THEN 1 ELSE 0 END + CASE WHEN x.buy THEN 1 ELSE 0 END,
         x.sell,
         CASE WHEN x.sell THEN w.shares END,
         CASE WHEN x.sell THEN w.shares * (s.close - w.entry) END,
         CASE WHEN x.buy THEN CAST(x.q AS BIGINT) END
  FROM walk w
  JOIN step s ON s.ticker = w.ticker AND s.i = w.i + 1
  CROSS JOIN LATERAL (
    SELECT sell, cash1, shares1, q, shares1 = 0 AND s.enter AND s.close > 0 AND q > 0 AS buy
    FROM (SELECT sell, cash1, shares1, CASE WHEN s.close > 0 THEN floor(cash1 * 0.2 / s.close) ELSE 0 END AS q
          FROM (SELECT sell,
                       w.cash + CASE WHEN sell THEN w.shares * s.close ELSE 0 END AS cash1,
                       CASE WHEN sell THEN 0 ELSE w.shares END AS shares1
                FROM (SELECT w.shares > 0 AND (s.leave OR s.close < w.entry * 0.95 OR s.close > w.entry * 1.1) AS sell) a) b) c
  ) x
), equity AS (
  SELECT ticker, i, ts, cash, shares AS position, cash + shares * close AS equity, sold, sell_pnl FROM walk
), curve AS (
  SELECT *, equity / NULLIF(lag(equity) OVER (PARTITION BY ticker ORDER BY i), 0) - 1 AS ret,
         (equity - max(equity) OVER (PARTITION BY ticker ORDER BY i ROWS UNBOUNDED PRECEDING))
           / max(equity) OVER (PARTITION BY ticker ORDER BY i ROWS UNBOUNDED PRECEDING) AS dd
  FROM equity
)
SELECT ticker,
       arg_max(equity, i) / 1000000.0 - 1 AS total_return,
       CASE WHEN stddev_samp(ret) * sqrt(252) > 0 THEN avg(ret) * 252 / (stddev_samp(ret) * sqrt(252)) ELSE 0.0 END AS sharpe,
       coalesce(min(dd), 0.0) AS max_drawdown,
       CASE WHEN count(*) FILTER (WHERE sold) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE sold AND sell_pnl > 0)) / (count(*) FILTER (WHERE sold)) END AS win_rate,
       count(*) FILTER (WHERE sold) AS n_sells,
       arg_max(equity, i) AS final_value
FROM curve GROUP BY ticker
