-- Hourly imbalance price distribution beside that hour's mean day-ahead price.
WITH i AS (
  SELECT market, zone, hour(timezone('UTC', start_time)) AS hour, quantile_cont(price, 0.25) AS q1,
         quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, avg(price) AS mean
  FROM (SELECT DISTINCT * FROM imbalance_prices) WHERE price IS NOT NULL GROUP BY ALL),
d AS (
  SELECT market, zone, hour(timezone('UTC', start_time)) AS hour, avg(price) AS dam_mean
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL)
SELECT coalesce(i.market, d.market) AS market, coalesce(i.zone, d.zone) AS zone, coalesce(i.hour, d.hour)::INTEGER AS hour,
       q1, median, q3, mean, dam_mean, mean - dam_mean AS gap
FROM i FULL JOIN d ON i.market = d.market AND i.zone = d.zone AND i.hour = d.hour
