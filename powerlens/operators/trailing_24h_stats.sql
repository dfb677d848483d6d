-- High, low, range and mean over the last 24 hours before each series' latest interval.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
last AS (SELECT market, zone, max(start_time) AS t_last FROM imb GROUP BY market, zone)
SELECT i.market, i.zone, timezone('UTC', l.t_last) AS t_last, count(*)::BIGINT AS n_rows,
       max(price) AS high, min(price) AS low, avg(price) AS mean_price, max(price) - min(price) AS price_range
FROM imb i JOIN last l ON i.market = l.market AND i.zone = l.zone
WHERE i.start_time >= l.t_last - INTERVAL 24 HOUR
GROUP BY i.market, i.zone, l.t_last
