-- Each distinct interval with its price split into short-regime and long-regime columns.
SELECT market, zone, timezone('UTC', start_time) AS start_time, price, niv,
       CASE WHEN niv < 0 THEN price END AS short_price,
       CASE WHEN niv >= 0 THEN price END AS long_price
FROM (SELECT DISTINCT * FROM imbalance_prices)
