-- Seven-row rolling mean of daily day-ahead means.
WITH d AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS mean_price
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL)
SELECT market, zone, day, mean_price,
       avg(mean_price) OVER (PARTITION BY market, zone ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM d
