-- Change and percentage change of the daily day-ahead mean from the previous day row.
WITH d AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS mean_price
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(mean_price) OVER (PARTITION BY market, zone ORDER BY day) AS prev FROM d)
SELECT market, zone, day, mean_price, mean_price - prev AS change,
       (mean_price - prev) * 100.0 / nullif(prev, 0) AS pct_change,
       CASE WHEN mean_price - prev < 0 THEN 'down' ELSE 'up' END AS direction
FROM l
