-- Highest price per series, its earliest time, the regime then and its ratio to the mean price.
WITH p AS (SELECT DISTINCT * FROM imbalance_prices WHERE price IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY price DESC, start_time, niv ASC NULLS LAST) AS rn,
         avg(price) OVER (PARTITION BY market, zone) AS mean_price
  FROM p)
SELECT market, zone, price AS spike_price, timezone('UTC', start_time) AS spike_time,
       CASE WHEN niv < 0 THEN 'short' ELSE 'long' END AS regime, mean_price,
       CASE WHEN mean_price > 0 THEN price / mean_price ELSE 1.0 END AS ratio
FROM ranked WHERE rn = 1
