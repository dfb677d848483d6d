-- Per series and UTC day, hourly mean prices from the first to the last hour with rows.
WITH h AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, hour(timezone('UTC', start_time)) AS hr, avg(price) AS m
  FROM (SELECT DISTINCT * FROM imbalance_prices) GROUP BY ALL),
d AS (SELECT market, zone, day, min(hr) AS first_hour, max(hr) AS last_hour FROM h GROUP BY ALL),
cells AS (SELECT d.market, d.zone, d.day, d.first_hour, d.last_hour, unnest(range(d.first_hour, d.last_hour + 1)) AS hr FROM d)
SELECT c.market, c.zone, c.day, any_value(c.first_hour)::INTEGER AS first_hour, any_value(c.last_hour)::INTEGER AS last_hour,
       list(h.m ORDER BY c.hr) AS hourly_means
FROM cells c LEFT JOIN h ON c.market = h.market AND c.zone = h.zone AND c.day = h.day AND c.hr = h.hr
GROUP BY c.market, c.zone, c.day
