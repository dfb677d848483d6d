-- Normal density with the sample mean and deviation at 200 points, scaled to the 50-bin histogram.
WITH s AS (
  SELECT market, zone, count(*) AS n, avg(price) AS mu, stddev_samp(price) AS sigma, min(price) AS lo, max(price) AS hi
  FROM (SELECT DISTINCT * FROM imbalance_prices) WHERE price IS NOT NULL GROUP BY ALL),
pts AS (SELECT *, unnest(generate_series(0, 199)) AS point FROM s WHERE sigma IS NOT NULL AND sigma <> 0),
x AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM pts)
SELECT market, zone, point::INTEGER AS point, x,
       n * (hi - lo) / 50 * exp(-(((x - mu) / sigma) ^ 2) / 2) / (sigma * sqrt(2 * pi())) AS density
FROM x
