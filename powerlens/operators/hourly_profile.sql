-- Day-ahead price profile by UTC hour of day with exact P10 and P90.
WITH p AS (SELECT market, zone, hour(timezone('UTC', start_time)) AS hour, price FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL),
o AS (SELECT market, zone, avg(price) AS overall_mean FROM p GROUP BY ALL)
SELECT market, zone, hour::INTEGER AS hour, avg(price) AS mean, max(price) AS high, min(price) AS low,
       quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.9) AS p90,
       hour BETWEEN 8 AND 19 AS is_peak, any_value(overall_mean) AS overall_mean
FROM p JOIN o USING (market, zone) GROUP BY market, zone, hour
