-- All-in ledger of the simple strategy, walked bar by bar with a recursion over (cash, shares, entry).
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
chg AS (
  SELECT ticker, i, ts, close, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) AS d FROM ordered
), ind AS (
  SELECT ticker, i, ts, close,
         CASE WHEN count(*) OVER w14 < 14 THEN NULL
              WHEN avg(greatest(-d, 0)) OVER w14 = 0 THEN CASE WHEN avg(greatest(d, 0)) OVER w14 > 0 THEN 100.0 END
              ELSE 100 - 100 / (1 + avg(greatest(d, 0)) OVER w14 / avg(greatest(-d, 0)) OVER w14) END AS rsi,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
         CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
  FROM chg
  WINDOW w14 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), sig AS (
  SELECT ticker, i, ts, close,
         coalesce(round(rsi, 8) < 30 AND round(sma_20, 8) > round(sma_50, 8), false) AS enter,
         coalesce(round(rsi, 8) > 70 OR round(sma_20, 8) < round(sma_50, 8), false) AS leave
  FROM ind
), step AS (
  SELECT ticker, i, ts, close, enter, leave FROM sig
), rec(ticker, i, ts, price, cash, shares, entry, seq, action, qty, pnl) AS (
  SELECT ticker, i, ts, close,
         CASE WHEN enter AND floor(100000.0 / close) > 0 THEN 100000.0 - floor(100000.0 / close) * close ELSE 100000.0 END,
         CASE WHEN enter AND floor(100000.0 / close) > 0 THEN CAST(floor(100000.0 / close) AS BIGINT) ELSE 0 END,
         CASE WHEN enter AND floor(100000.0 / close) > 0 THEN close ELSE 0.0 END,
         CASE WHEN enter AND floor(100000.0 / close) > 0 THEN 1 ELSE 0 END,
         CASE WHEN enter AND floor(100000.0 / close) > 0 THEN 'BUY' END,
         CASE WHEN enter AND floor(100000.0 / close) > 0 THEN CAST(floor(100000.0 / close) AS BIGINT) END,
         CAST(NULL AS DOUBLE)
  FROM step WHERE i = 1
  UNION ALL
  SELECT s.ticker, s.i, s.ts, s.close,
         CASE WHEN r.shares = 0 AND s.enter AND floor(r.cash / s.close) > 0 THEN r.cash - floor(r.cash / s.close) * s.close
              WHEN r.shares > 0 AND s.leave THEN r.cash + r.shares * s.close ELSE r.cash END,
         CASE WHEN r.shares = 0 AND s.enter AND floor(r.cash / s.close) > 0 THEN CAST(floor(r.cash / s.close) AS BIGINT)
              WHEN r.shares > 0 AND s.leave THEN 0 ELSE r.shares END,
         CASE WHEN r.shares = 0 AND s.enter AND floor(r.cash / s.close) > 0 THEN s.close ELSE r.entry END,
         CASE WHEN (r.shares = 0 AND s.enter AND floor(r.cash / s.close) > 0) OR (r.shares > 0 AND s.leave) THEN r.seq + 1 ELSE r.seq END,
         CASE WHEN r.shares = 0 AND s.enter AND floor(r.cash / s.close) > 0 THEN 'BUY'
              WHEN r.shares > 0 AND s.leave THEN 'SELL' END,
         CASE WHEN r.shares = 0 AND s.enter AND floor(r.cash / s.close) > 0 THEN CAST(floor(r.cash / s.close) AS BIGINT)
              WHEN r.shares > 0 AND s.leave THEN r.shares END,
         CASE WHEN r.shares > 0 AND s.leave THEN r.shares * (s.close - r.entry) END
  FROM rec r JOIN step s ON s.ticker = r.ticker AND s.i = r.i + 1
)
SELECT ticker, CAST(seq AS INTEGER) AS seq, ts, action, price, qty AS shares, pnl FROM rec WHERE action IS NOT NULL
