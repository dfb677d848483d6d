-- Mean imbalance price per series and start-time year, trade dates 2022-01-01 to 2025-12-31.
SELECT market, zone, year(timezone('UTC', start_time))::INTEGER AS year, avg(price) AS mean_price, count(*)::BIGINT AS n_prices
FROM (SELECT DISTINCT * FROM imbalance_prices)
WHERE price IS NOT NULL AND trade_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
GROUP BY ALL
