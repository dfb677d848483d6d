-- Mean day-ahead price in peak hours [08:00, 20:00) UTC against the rest, and the premium.
WITH s AS (
  SELECT market, zone,
         avg(price) FILTER (WHERE hour(timezone('UTC', start_time)) BETWEEN 8 AND 19) AS peak_mean,
         avg(price) FILTER (WHERE hour(timezone('UTC', start_time)) NOT BETWEEN 8 AND 19) AS offpeak_mean
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL)
SELECT market, zone, peak_mean, offpeak_mean,
       CASE WHEN peak_mean <> 0 AND offpeak_mean > 0 THEN (peak_mean / offpeak_mean - 1) * 100 END AS premium_pct
FROM s
