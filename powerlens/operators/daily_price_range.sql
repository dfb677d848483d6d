-- Mean, high, low and spread of day-ahead prices per series and delivery day with prices.
SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS mean_price,
       max(price) AS high, min(price) AS low, max(price) - min(price) AS spread
FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL
