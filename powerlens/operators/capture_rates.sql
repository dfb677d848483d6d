-- Overall, long and short mean imbalance price as a percentage of the mean day-ahead price.
WITH i AS (
  SELECT market, zone, avg(price) AS overall_mean,
         avg(price) FILTER (WHERE niv >= 0 OR niv IS NULL) AS long_mean,
         avg(price) FILTER (WHERE niv < 0) AS short_mean
  FROM (SELECT DISTINCT * FROM imbalance_prices) GROUP BY ALL),
d AS (SELECT market, zone, avg(price) AS dam_mean FROM (SELECT DISTINCT * FROM dam_prices) GROUP BY ALL),
j AS (
  SELECT i.*, d.dam_mean,
         CASE WHEN d.dam_mean > 0 AND overall_mean <> 0 THEN 100.0 * overall_mean / d.dam_mean END AS overall_rate,
         CASE WHEN d.dam_mean > 0 AND long_mean <> 0 THEN 100.0 * long_mean / d.dam_mean END AS long_rate,
         CASE WHEN d.dam_mean > 0 AND short_mean <> 0 THEN 100.0 * short_mean / d.dam_mean END AS short_rate
  FROM i LEFT JOIN d USING (market, zone))
SELECT market, zone, overall_mean, long_mean, short_mean, dam_mean, overall_rate, long_rate, short_rate,
       CASE WHEN overall_rate >= 95 THEN 'strong' WHEN overall_rate >= 80 THEN 'fair' WHEN overall_rate IS NOT NULL THEN 'weak' END AS overall_rating,
       CASE WHEN long_rate >= 95 THEN 'strong' WHEN long_rate >= 80 THEN 'fair' WHEN long_rate IS NOT NULL THEN 'weak' END AS long_rating,
       CASE WHEN short_rate >= 100 THEN 'premium' WHEN short_rate IS NOT NULL THEN 'discount' END AS short_rating
FROM j
