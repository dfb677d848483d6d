-- Which price feeds each known series has.
WITH keys AS (
  SELECT market, zone FROM imbalance_prices UNION SELECT market, zone FROM dam_prices
  UNION SELECT market, zone FROM report_files UNION SELECT market, zone FROM grid_files),
i AS (SELECT market, zone, count(*) AS n FROM (SELECT DISTINCT * FROM imbalance_prices) GROUP BY ALL),
d AS (SELECT market, zone, count(*) AS n FROM (SELECT DISTINCT * FROM dam_prices) GROUP BY ALL)
SELECT k.market, k.zone, coalesce(i.n, 0)::BIGINT AS imb_rows, coalesce(d.n, 0)::BIGINT AS dam_rows,
       CASE WHEN coalesce(i.n, 0) > 0 AND coalesce(d.n, 0) > 0 THEN 'both'
            WHEN coalesce(i.n, 0) > 0 THEN 'imbalance_only'
            WHEN coalesce(d.n, 0) > 0 THEN 'day_ahead_only' ELSE 'none' END AS availability
FROM keys k LEFT JOIN i USING (market, zone) LEFT JOIN d USING (market, zone)
