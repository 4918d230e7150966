-- Valid prints: one row per print_id, cancelled and non-positive prints left out.
SELECT DISTINCT print_id, ticker, ts, price, size, venue, sale_condition, received_at
FROM trade_prints
WHERE (sale_condition IS NULL OR sale_condition <> 'cancelled') AND price > 0 AND size > 0
