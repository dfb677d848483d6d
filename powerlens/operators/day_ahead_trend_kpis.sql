-- Mean of daily day-ahead means, latest rolling mean and its gap, and the latest daily change.
WITH d AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, avg(price) AS mean_price
  FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
w AS (
  SELECT *, avg(mean_price) OVER (PARTITION BY market, zone ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rm,
         lag(mean_price) OVER (PARTITION BY market, zone ORDER BY day) AS prev
  FROM d)
SELECT market, zone, avg(mean_price) AS mean_of_daily, arg_max(rm, day) AS latest_rolling,
       arg_max(rm, day) - avg(mean_price) AS rolling_gap,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE arg_max_null(mean_price - prev, day) END AS latest_change,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE arg_max_null((mean_price - prev) * 100.0 / nullif(prev, 0), day) END AS latest_pct_change
FROM w GROUP BY ALL
