WITH p AS (
    SELECT DISTINCT print_id, ticker, ts, venue, price FROM trade_prints
    WHERE sale_condition IS DISTINCT FROM 'cancelled' AND price > 0 AND size > 0
), m AS (
    SELECT a.print_id, max({'ts': b.ts, 'print_id': b.print_id, 'venue': b.venue, 'price': b.price}) AS o
    FROM p a JOIN p b ON a.ticker = b.ticker AND a.ts::DATE = b.ts::DATE AND a.venue <> b.venue
        AND (b.ts < a.ts OR (b.ts = a.ts AND b.print_id < a.print_id))
    GROUP BY a.print_id
)
SELECT p.print_id, ticker, p.ts, p.venue, p.price,
       o.print_id AS other_print_id, o.venue AS other_venue, o.price AS other_price,
       date_diff('microsecond', o.ts, p.ts) / 1e6 AS age_seconds, p.price / o.price - 1 AS gap
FROM p LEFT JOIN m USING (print_id)
