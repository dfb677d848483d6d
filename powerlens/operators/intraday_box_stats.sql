-- Box-plot statistics of imbalance prices per series and UTC hour of day.
WITH p AS (
  SELECT market, zone, hour(timezone('UTC', start_time)) AS hour, price
  FROM (SELECT DISTINCT * FROM imbalance_prices) WHERE price IS NOT NULL),
s AS (
  SELECT market, zone, hour, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3, avg(price) AS mean, stddev_samp(price) AS sd
  FROM p GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM s),
w AS (
  SELECT p.market, p.zone, p.hour,
         min(price) FILTER (WHERE price >= lo_f) AS lower_whisker,
         max(price) FILTER (WHERE price <= hi_f) AS upper_whisker,
         count(*) FILTER (WHERE price < lo_f OR price > hi_f) AS n_outliers
  FROM p JOIN f USING (market, zone, hour) GROUP BY ALL)
SELECT market, zone, hour::INTEGER AS hour, n::BIGINT AS n, q1, median, q3, iqr, lower_whisker, upper_whisker,
       n_outliers::BIGINT AS n_outliers, mean, sd
FROM f JOIN w USING (market, zone, hour)
