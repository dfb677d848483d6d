-- The daily imbalance summary, as written to and read back from the CSV export.
WITH r AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, start_time, price, niv
  FROM (SELECT DISTINCT * FROM imbalance_prices)),
s AS (
  SELECT market, zone, day, sign(niv) AS sg,
         lag(sign(niv)) OVER (PARTITION BY market, zone, day ORDER BY start_time, niv) AS prev
  FROM r WHERE niv IS NOT NULL AND niv <> 0),
f AS (SELECT market, zone, day, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS flips FROM s GROUP BY ALL),
d AS (
  SELECT market, zone, day, avg(price) AS mean_price, max(price) AS peak_price, min(price) AS low_price,
         avg(niv) AS mean_niv, round_even(100.0 * count(*) FILTER (WHERE niv < 0) / count(*), 1) AS pct_short
  FROM r GROUP BY ALL),
dam AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS dam_mean
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL)
SELECT market, zone, day, mean_price, peak_price, low_price, mean_niv, coalesce(flips, 0)::BIGINT AS flips,
       pct_short, dam_mean, mean_price - dam_mean AS basis
FROM d LEFT JOIN f USING (market, zone, day) LEFT JOIN dam USING (market, zone, day)
