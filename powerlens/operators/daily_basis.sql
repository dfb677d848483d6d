-- Daily mean imbalance price against the daily mean day-ahead price per series.
WITH i AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS imb_mean
  FROM (SELECT DISTINCT * FROM imbalance_prices) WHERE price IS NOT NULL GROUP BY ALL),
d AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS dam_mean
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL)
SELECT market, zone, day, imb_mean, dam_mean, imb_mean - dam_mean AS basis,
       CASE WHEN imb_mean - dam_mean >= 0 THEN 'positive' WHEN imb_mean - dam_mean < 0 THEN 'negative' END AS sign,
       dam_mean IS NOT NULL AS matched
FROM i LEFT JOIN d USING (market, zone, day)
