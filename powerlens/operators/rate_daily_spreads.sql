-- Each day's day-ahead spread rated against the series' median spread.
WITH d AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, max(price) - min(price) AS spread
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
m AS (SELECT market, zone, quantile_cont(spread, 0.5) AS median_spread FROM d GROUP BY ALL)
SELECT market, zone, day, spread,
       avg(spread) OVER (PARTITION BY market, zone ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_spread,
       median_spread,
       CASE WHEN spread > 1.5 * median_spread THEN 'extreme' WHEN spread > median_spread THEN 'wide' ELSE 'normal' END AS rating
FROM d JOIN m USING (market, zone)
