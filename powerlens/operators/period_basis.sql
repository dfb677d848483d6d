-- Mean imbalance minus mean day-ahead price per series, with no time matching.
WITH i AS (SELECT market, zone, avg(price) AS imb_mean FROM (SELECT DISTINCT * FROM imbalance_prices) GROUP BY ALL),
d AS (SELECT market, zone, avg(price) AS dam_mean FROM (SELECT DISTINCT * FROM dam_prices) GROUP BY ALL)
SELECT market, zone, imb_mean, dam_mean, imb_mean - dam_mean AS basis,
       CASE WHEN imb_mean - dam_mean > 5 THEN 'above' WHEN imb_mean - dam_mean < -5 THEN 'below'
            WHEN imb_mean - dam_mean IS NOT NULL THEN 'in_line' END AS rating
FROM i LEFT JOIN d USING (market, zone)
