-- Row count, mean, peak, sample deviation and coefficient of variation of prices per series.
SELECT market, zone, count(*)::BIGINT AS n_rows, avg(price) AS mean_price, max(price) AS peak_price,
       stddev_samp(price) AS sd_price,
       CASE WHEN avg(price) > 0 THEN stddev_samp(price) / avg(price) ELSE 0.0 END AS cv
FROM (SELECT DISTINCT * FROM imbalance_prices)
GROUP BY market, zone
