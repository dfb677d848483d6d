-- Commercial view: capture rates, basis, percentiles, complement short share, day-ahead dispersion, premium, guidance.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
dam AS (SELECT DISTINCT * FROM dam_prices),
i AS (
  SELECT market, zone, avg(price) AS overall_mean,
         avg(price) FILTER (WHERE niv >= 0 OR niv IS NULL) AS long_mean, avg(price) FILTER (WHERE niv < 0) AS short_mean,
         quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.9) AS p90,
         100.0 * count(*) FILTER (WHERE niv < 0) / count(*) AS pct_short
  FROM imb GROUP BY ALL),
d AS (
  SELECT market, zone, avg(price) AS dam_mean, stddev_samp(price) AS sd, count(price) AS n,
         avg(price) FILTER (WHERE hour(timezone('UTC', start_time)) BETWEEN 8 AND 19) AS peak_mean,
         avg(price) FILTER (WHERE hour(timezone('UTC', start_time)) NOT BETWEEN 8 AND 19) AS offpeak_mean
  FROM dam GROUP BY ALL),
keys AS (SELECT DISTINCT market, zone FROM imb UNION SELECT DISTINCT market, zone FROM dam)
SELECT k.market, k.zone,
       CASE WHEN d.dam_mean > 0 AND i.overall_mean <> 0 THEN 100.0 * i.overall_mean / d.dam_mean END AS overall_rate,
       CASE WHEN d.dam_mean > 0 AND i.long_mean <> 0 THEN 100.0 * i.long_mean / d.dam_mean END AS long_rate,
       CASE WHEN d.dam_mean > 0 AND i.short_mean <> 0 THEN 100.0 * i.short_mean / d.dam_mean END AS short_rate,
       i.overall_mean - d.dam_mean AS basis, i.p10, i.p50, i.p90, i.pct_short, d.dam_mean,
       CASE WHEN coalesce(d.n, 0) = 0 THEN NULL WHEN d.dam_mean > 0 THEN d.sd / d.dam_mean * 100.0 ELSE 0.0 END AS dam_cv_pct,
       CASE WHEN d.peak_mean <> 0 AND d.offpeak_mean > 0 THEN (d.peak_mean / d.offpeak_mean - 1) * 100 END AS premium_pct,
       CASE WHEN i.market IS NULL THEN NULL
            WHEN i.overall_mean - d.dam_mean > 10 THEN 'cost_warning' WHEN i.overall_mean - d.dam_mean < -10 THEN 'favourable'
            ELSE 'range' END AS guidance
FROM keys k LEFT JOIN i USING (market, zone) LEFT JOIN d USING (market, zone)
