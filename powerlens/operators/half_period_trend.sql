-- First-half against second-half mean of each series' buckets, for both feeds.
WITH r AS (SELECT market, zone, date_trunc('day', timezone('UTC', start_time)) AS b, price FROM (SELECT DISTINCT * FROM imbalance_prices)),
agg AS (SELECT market, zone, b, avg(price) AS m FROM r GROUP BY ALL),
spine AS (SELECT market, zone, unnest(generate_series(b0, b1, INTERVAL 1 DAY)) AS b FROM (SELECT market, zone, min(b) AS b0, max(b) AS b1 FROM agg GROUP BY market, zone)),
imb AS (SELECT s.market, s.zone, 'imbalance' AS feed, s.b, a.m, 5.0 AS th FROM spine s LEFT JOIN agg a USING (market, zone, b)),
dam AS (
  SELECT market, zone, 'day_ahead' AS feed, date_trunc('day', timezone('UTC', start_time)) AS b, avg(price) AS m, 3.0 AS th
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
allb AS (SELECT * FROM imb UNION ALL SELECT * FROM dam),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone, feed ORDER BY b) AS rn, count(*) OVER (PARTITION BY market, zone, feed) AS n
  FROM allb),
h AS (
  SELECT market, zone, feed, any_value(th) AS th, any_value(n)::BIGINT AS n_buckets,
         avg(m) FILTER (WHERE rn <= greatest(n // 2, 1)) AS first_mean,
         avg(m) FILTER (WHERE rn > greatest(n // 2, 1)) AS second_raw
  FROM ranked GROUP BY ALL),
t AS (
  SELECT *, CASE WHEN n_buckets = 1 THEN first_mean ELSE second_raw END AS second_mean FROM h),
p AS (
  SELECT *, CASE WHEN n_buckets = 1 OR first_mean IS NULL OR first_mean <= 0 THEN 0.0
                 WHEN second_mean IS NULL THEN NULL
                 ELSE (second_mean / first_mean - 1) * 100 END AS trend_pct FROM t)
SELECT market, zone, feed, n_buckets, first_mean, second_mean, trend_pct,
       CASE WHEN trend_pct > th THEN 'rising' WHEN trend_pct < -th THEN 'falling' ELSE 'flat' END AS direction
FROM p
