-- Daily mean, high and low imbalance price per series, every day from the first to the last.
WITH r AS (SELECT market, zone, date_trunc('day', timezone('UTC', start_time)) AS b, price FROM (SELECT DISTINCT * FROM imbalance_prices)),
agg AS (SELECT market, zone, b, avg(price) AS mean_price, max(price) AS high, min(price) AS low FROM r GROUP BY ALL),
spine AS (SELECT market, zone, unnest(generate_series(b0, b1, INTERVAL 1 DAY)) AS b FROM (SELECT market, zone, min(b) AS b0, max(b) AS b1 FROM agg GROUP BY market, zone))
SELECT s.market, s.zone, s.b AS bucket_start, a.mean_price, a.high, a.low FROM spine s LEFT JOIN agg a USING (market, zone, b)
