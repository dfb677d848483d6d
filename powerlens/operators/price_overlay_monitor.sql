-- Every distinct row of both price feeds with its Monday-to-Sunday week; imbalance prices split by regime.
SELECT market, zone, date_trunc('week', trade_date)::DATE AS week_start, 'imbalance' AS kind, start_time AS ts, price, niv,
  CASE WHEN niv < 0 THEN price END AS short_price, CASE WHEN niv >= 0 THEN price END AS long_price
FROM (SELECT DISTINCT * FROM imbalance_prices)
UNION ALL
SELECT market, zone, date_trunc('week', timezone('UTC', start_time))::DATE, 'day_ahead', start_time, price, NULL, NULL, NULL
FROM (SELECT DISTINCT * FROM dam_prices)
