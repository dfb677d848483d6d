-- Each day's flips rated against the series' median and upper quartile of daily flips.
WITH r AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, start_time, niv
  FROM (SELECT DISTINCT * FROM imbalance_prices)),
s AS (
  SELECT market, zone, day, sign(niv) AS sg,
         lag(sign(niv)) OVER (PARTITION BY market, zone, day ORDER BY start_time, niv) AS prev
  FROM r WHERE niv IS NOT NULL AND niv <> 0),
f AS (SELECT market, zone, day, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS flips FROM s GROUP BY ALL),
days AS (SELECT market, zone, day, coalesce(flips, 0)::BIGINT AS flips FROM (SELECT DISTINCT market, zone, day FROM r) LEFT JOIN f USING (market, zone, day)),
q AS (SELECT market, zone, quantile_cont(flips, 0.5) AS median_flips, quantile_cont(flips, 0.75) AS p75_flips FROM days GROUP BY ALL)
SELECT market, zone, day, flips, median_flips::DOUBLE AS median_flips, p75_flips::DOUBLE AS p75_flips,
       CASE WHEN flips > p75_flips THEN 'high' WHEN flips > median_flips THEN 'elevated' ELSE 'normal' END AS rating
FROM days JOIN q USING (market, zone)
