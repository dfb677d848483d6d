-- Dearest and cheapest hour of day and calendar day per feed and series, from means of heatmap cells.
WITH p AS (
  SELECT market, zone, 'imbalance' AS feed, start_time, price FROM (SELECT DISTINCT * FROM imbalance_prices)
  UNION ALL
  SELECT market, zone, 'day_ahead', start_time, price FROM (SELECT DISTINCT * FROM dam_prices)),
cells AS (
  SELECT market, zone, feed, CAST(timezone('UTC', start_time) AS DATE) AS day, hour(timezone('UTC', start_time)) AS h, avg(price) AS cell
  FROM p GROUP BY ALL HAVING avg(price) IS NOT NULL),
hv AS (SELECT market, zone, feed, h, avg(cell) AS v FROM cells GROUP BY ALL),
dv AS (SELECT market, zone, feed, day, avg(cell) AS v FROM cells GROUP BY ALL),
hx AS (
  SELECT market, zone, feed, arg_min(h, (-v, h)) AS dear_hour, max(v) AS dear_hour_price,
         arg_min(h, (v, h)) AS cheap_hour, min(v) AS cheap_hour_price FROM hv GROUP BY ALL),
dx AS (
  SELECT market, zone, feed, arg_min(day, (-v, day)) AS dear_day, max(v) AS dear_day_price,
         arg_min(day, (v, day)) AS cheap_day, min(v) AS cheap_day_price FROM dv GROUP BY ALL)
SELECT market, zone, feed, dear_hour::INTEGER AS dear_hour, dear_hour_price, cheap_hour::INTEGER AS cheap_hour, cheap_hour_price,
       dear_day, dear_day_price, cheap_day, cheap_day_price
FROM hx FULL JOIN dx USING (market, zone, feed)
