-- Daily imbalance envelope means (gaps kept) beside daily day-ahead means on one time axis.
WITH r AS (SELECT market, zone, date_trunc('day', timezone('UTC', start_time)) AS b, price FROM (SELECT DISTINCT * FROM imbalance_prices)),
agg AS (SELECT market, zone, b, avg(price) AS m FROM r GROUP BY ALL),
spine AS (SELECT market, zone, unnest(generate_series(b0, b1, INTERVAL 1 DAY)) AS b FROM (SELECT market, zone, min(b) AS b0, max(b) AS b1 FROM agg GROUP BY market, zone)),
dam AS (
  SELECT market, zone, CAST(CAST(timezone('UTC', start_time) AS DATE) AS TIMESTAMP) AS b, avg(price) AS m
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL)
SELECT s.market, s.zone, 'imbalance' AS kind, s.b AS ts, a.m AS price FROM spine s LEFT JOIN agg a USING (market, zone, b)
UNION ALL
SELECT market, zone, 'day_ahead', b, m FROM dam
