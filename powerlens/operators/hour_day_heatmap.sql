-- Day-by-hour matrix of mean prices per feed, series and UTC day.
WITH p AS (
  SELECT market, zone, 'imbalance' AS feed, start_time, price FROM (SELECT DISTINCT * FROM imbalance_prices)
  UNION ALL
  SELECT market, zone, 'day_ahead', start_time, price FROM (SELECT DISTINCT * FROM dam_prices)),
c AS (SELECT market, zone, feed, CAST(timezone('UTC', start_time) AS DATE) AS day, hour(timezone('UTC', start_time)) AS h, price FROM p)
SELECT market, zone, feed, day,
       avg(price) FILTER (WHERE h = 0) AS h00,
       avg(price) FILTER (WHERE h = 1) AS h01,
       avg(price) FILTER (WHERE h = 2) AS h02,
       avg(price) FILTER (WHERE h = 3) AS h03,
       avg(price) FILTER (WHERE h = 4) AS h04,
       avg(price) FILTER (WHERE h = 5) AS h05,
       avg(price) FILTER (WHERE h = 6) AS h06,
       avg(price) FILTER (WHERE h = 7) AS h07,
       avg(price) FILTER (WHERE h = 8) AS h08,
       avg(price) FILTER (WHERE h = 9) AS h09,
       avg(price) FILTER (WHERE h = 10) AS h10,
       avg(price) FILTER (WHERE h = 11) AS h11,
       avg(price) FILTER (WHERE h = 12) AS h12,
       avg(price) FILTER (WHERE h = 13) AS h13,
       avg(price) FILTER (WHERE h = 14) AS h14,
       avg(price) FILTER (WHERE h = 15) AS h15,
       avg(price) FILTER (WHERE h = 16) AS h16,
       avg(price) FILTER (WHERE h = 17) AS h17,
       avg(price) FILTER (WHERE h = 18) AS h18,
       avg(price) FILTER (WHERE h = 19) AS h19,
       avg(price) FILTER (WHERE h = 20) AS h20,
       avg(price) FILTER (WHERE h = 21) AS h21,
       avg(price) FILTER (WHERE h = 22) AS h22,
       avg(price) FILTER (WHERE h = 23) AS h23
FROM c GROUP BY market, zone, feed, day
