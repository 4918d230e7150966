-- Total P&L, wins, losses and win ratio over every trade-log row.
WITH typed AS (
  SELECT CASE WHEN trim(replace(coalesce(pnl, ''), ',', '')) = '' THEN 0.0
              ELSE TRY_CAST(trim(replace(pnl, ',', '')) AS DOUBLE) END AS pnl
  FROM trade_log
), agg AS (
  SELECT count(*) AS n, sum(pnl) AS s, count(*) FILTER (WHERE pnl > 0) AS wins,
         count(*) FILTER (WHERE pnl < 0) AS losses
  FROM typed
)
SELECT round(coalesce(s, 0), 2) AS total_pnl, wins, losses,
       CASE WHEN wins + losses = 0 THEN 0.0 ELSE round(wins / (wins + losses), 4) END AS win_ratio
FROM agg WHERE n > 0
