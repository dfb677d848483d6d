-- Exact price percentiles and interquartile range per feed and series.
WITH p AS (
  SELECT market, zone, 'imbalance' AS feed, price FROM (SELECT DISTINCT * FROM imbalance_prices)
  UNION ALL
  SELECT market, zone, 'day_ahead', price FROM (SELECT DISTINCT * FROM dam_prices))
SELECT market, zone, feed, quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.25) AS p25,
       quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90,
       quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr
FROM p WHERE price IS NOT NULL GROUP BY ALL
