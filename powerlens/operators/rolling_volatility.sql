-- 14-bucket rolling sample deviation of daily mean prices, null unless the window is full and gap-free.
WITH r AS (SELECT market, zone, date_trunc('day', timezone('UTC', start_time)) AS b, price FROM (SELECT DISTINCT * FROM imbalance_prices)),
agg AS (SELECT market, zone, b, avg(price) AS m FROM r GROUP BY ALL),
spine AS (SELECT market, zone, unnest(generate_series(b0, b1, INTERVAL 1 DAY)) AS b FROM (SELECT market, zone, min(b) AS b0, max(b) AS b1 FROM agg GROUP BY market, zone)),
env AS (SELECT s.market, s.zone, s.b, a.m FROM spine s LEFT JOIN agg a USING (market, zone, b))
SELECT market, zone, b AS bucket_start,
       CASE WHEN count(m) OVER w = 14 THEN stddev_samp(m) OVER w END AS rolling_sd
FROM env
WINDOW w AS (PARTITION BY market, zone ORDER BY b ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
