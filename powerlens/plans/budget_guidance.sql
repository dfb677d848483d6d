-- Budget guidance per imbalance series from the period basis, with the price range and regime context.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
i AS (
  SELECT market, zone, avg(price) AS mean_price, quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.9) AS p90,
         100.0 * count(*) FILTER (WHERE niv < 0) / count(*) AS pct_short,
         avg(price) FILTER (WHERE niv < 0) AS short_mean,
         avg(price) FILTER (WHERE niv >= 0 OR niv IS NULL) AS long_mean
  FROM imb GROUP BY ALL),
d AS (SELECT market, zone, avg(price) AS dam_mean FROM (SELECT DISTINCT * FROM dam_prices) GROUP BY ALL)
SELECT market, zone,
       CASE WHEN mean_price - dam_mean > 10 THEN 'cost_warning' WHEN mean_price - dam_mean < -10 THEN 'favourable' ELSE 'range' END AS guidance,
       mean_price - dam_mean AS basis, p10, p90, pct_short, short_mean, long_mean, mean_price
FROM i LEFT JOIN d USING (market, zone)
