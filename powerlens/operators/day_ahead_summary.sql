-- Day-ahead level, dispersion and shares above 100 and below 50 EUR/MWh with ratings.
WITH s AS (
  SELECT market, zone, avg(price) AS mean, max(price) AS high, min(price) AS low, stddev_samp(price) AS sd,
         100.0 * count(*) FILTER (WHERE price > 100) / count(*) AS pct_above_100,
         100.0 * count(*) FILTER (WHERE price < 50) / count(*) AS pct_below_50
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CASE WHEN mean > 0 THEN sd / mean * 100.0 ELSE 0.0 END AS cv_pct FROM s)
SELECT market, zone, mean, high, low, sd, cv_pct, pct_above_100, pct_below_50,
       CASE WHEN cv_pct > 60 THEN 'high' WHEN cv_pct > 35 THEN 'moderate' WHEN cv_pct IS NOT NULL THEN 'low' END AS cv_rating,
       CASE WHEN pct_above_100 > 20 THEN 'frequent' WHEN pct_above_100 > 5 THEN 'occasional' WHEN pct_above_100 IS NOT NULL THEN 'rare' END AS above_100_rating
FROM c
