-- Fraction of each daily bucket's intervals with the system short, gaps kept.
WITH r AS (SELECT market, zone, date_trunc('day', timezone('UTC', start_time)) AS b, niv FROM (SELECT DISTINCT * FROM imbalance_prices)),
agg AS (SELECT market, zone, b, count(*) FILTER (WHERE niv < 0) / count(*) AS short_share FROM r GROUP BY ALL),
spine AS (SELECT market, zone, unnest(generate_series(b0, b1, INTERVAL 1 DAY)) AS b FROM (SELECT market, zone, min(b) AS b0, max(b) AS b1 FROM agg GROUP BY market, zone))
SELECT s.market, s.zone, s.b AS bucket_start, a.short_share FROM spine s LEFT JOIN agg a USING (market, zone, b)
