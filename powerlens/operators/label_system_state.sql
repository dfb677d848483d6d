-- Each distinct interval with its three-way state and two-way direction.
SELECT market, zone, timezone('UTC', start_time) AS start_time, price, niv,
       CASE WHEN niv < 0 THEN 'short' WHEN niv > 0 THEN 'long' ELSE 'balanced' END AS state,
       CASE WHEN niv < 0 THEN 'short' ELSE 'long' END AS direction
FROM (SELECT DISTINCT * FROM imbalance_prices)
