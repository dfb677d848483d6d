-- Dearest and cheapest hour of the day-ahead profile and the dearest hour's premium.
WITH h AS (
  SELECT market, zone, hour(timezone('UTC', start_time)) AS hour, avg(price) AS m
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY m DESC, hour) AS rd,
         row_number() OVER (PARTITION BY market, zone ORDER BY m, hour) AS rc,
         avg(m) OVER (PARTITION BY market, zone) AS moh
  FROM h)
SELECT market, zone,
       max(hour) FILTER (WHERE rd = 1)::INTEGER AS dear_hour, max(m) FILTER (WHERE rd = 1) AS dear_mean,
       max(hour) FILTER (WHERE rc = 1)::INTEGER AS cheap_hour, max(m) FILTER (WHERE rc = 1) AS cheap_mean,
       any_value(moh) AS mean_of_hourly, max(m) FILTER (WHERE rd = 1) - any_value(moh) AS dear_premium
FROM r GROUP BY ALL
