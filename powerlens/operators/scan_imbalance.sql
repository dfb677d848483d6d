-- Distinct imbalance rows whose trade date lies in the default history range.
SELECT DISTINCT market, zone, trade_date,
       timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, price, niv
FROM imbalance_prices
WHERE trade_date BETWEEN DATE '2022-01-01' AND DATE '2026-01-01'
