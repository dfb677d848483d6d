-- Chart notes per imbalance series in fixed order: trend, volatility shift, dearest and cheapest hour and day, basis.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
r AS (SELECT market, zone, date_trunc('day', timezone('UTC', start_time)) AS b, price FROM imb),
agg AS (SELECT market, zone, b, avg(price) AS m FROM r GROUP BY ALL),
spine AS (SELECT market, zone, unnest(generate_series(b0, b1, INTERVAL 1 DAY)) AS b FROM (SELECT market, zone, min(b) AS b0, max(b) AS b1 FROM agg GROUP BY market, zone)),
env AS (SELECT s.market, s.zone, s.b, a.m FROM spine s LEFT JOIN agg a USING (market, zone, b)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY b) AS rn, count(*) OVER (PARTITION BY market, zone) AS n FROM env),
h AS (
  SELECT market, zone, any_value(n) AS n,
         avg(m) FILTER (WHERE rn <= greatest(n // 2, 1)) AS fm, avg(m) FILTER (WHERE rn > greatest(n // 2, 1)) AS sm_raw
  FROM ranked GROUP BY ALL),
trend AS (
  SELECT market, zone,
         CASE WHEN n = 1 OR fm IS NULL OR fm <= 0 THEN 0.0
              WHEN (CASE WHEN n = 1 THEN fm ELSE sm_raw END) IS NULL THEN NULL
              ELSE ((CASE WHEN n = 1 THEN fm ELSE sm_raw END) / fm - 1) * 100 END AS trend_pct
  FROM h),
rv AS (
  SELECT market, zone, b, CASE WHEN count(m) OVER w = 14 THEN stddev_samp(m) OVER w END AS sd FROM env
  WINDOW w AS (PARTITION BY market, zone ORDER BY b ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
vol AS (
  SELECT market, zone, coalesce(arg_max(sd, b) FILTER (WHERE sd IS NOT NULL), 0.0) AS latest_sd, coalesce(avg(sd), 1.0) AS mean_sd
  FROM rv GROUP BY ALL),
cells AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, hour(timezone('UTC', start_time)) AS hr, avg(price) AS cell
  FROM imb GROUP BY ALL HAVING avg(price) IS NOT NULL),
hv AS (SELECT market, zone, hr, avg(cell) AS v FROM cells GROUP BY ALL),
dv AS (SELECT market, zone, day, avg(cell) AS v FROM cells GROUP BY ALL),
hx AS (SELECT market, zone, arg_min(hr, (-v, hr)) AS dh, max(v) AS dhp, arg_min(hr, (v, hr)) AS ch, min(v) AS chp FROM hv GROUP BY ALL),
dx AS (SELECT market, zone, arg_min(day, (-v, day)) AS dd, max(v) AS ddp, arg_min(day, (v, day)) AS cd, min(v) AS cdp FROM dv GROUP BY ALL),
st AS (SELECT market, zone, avg(price) AS mean_price, CASE WHEN avg(price) > 0 THEN stddev_samp(price) / avg(price) * 100 ELSE 0.0 END AS cv_pct FROM imb GROUP BY ALL),
dm AS (SELECT market, zone, avg(price) AS dam_mean FROM (SELECT DISTINCT * FROM dam_prices) GROUP BY ALL),
j AS (
  SELECT * FROM st LEFT JOIN trend USING (market, zone) LEFT JOIN vol USING (market, zone)
  LEFT JOIN hx USING (market, zone) LEFT JOIN dx USING (market, zone) LEFT JOIN dm USING (market, zone)),
notes AS (
  SELECT market, zone, 1 AS o, 'trend' AS rule,
         CASE WHEN trend_pct > 5 THEN 'rising' WHEN trend_pct < -5 THEN 'falling' ELSE 'flat' END AS level, trend_pct AS metric FROM j
  UNION ALL
  SELECT market, zone, 2, 'volatility',
         CASE WHEN latest_sd > 1.4 * mean_sd THEN 'spiking' WHEN latest_sd < 0.6 * mean_sd THEN 'compressed' WHEN cv_pct > 60 THEN 'dispersed' END,
         latest_sd FROM j
  UNION ALL SELECT market, zone, 3, 'dear_hour', lpad(dh::VARCHAR, 2, '0'), dhp FROM j WHERE dh IS NOT NULL
  UNION ALL SELECT market, zone, 4, 'cheap_hour', lpad(ch::VARCHAR, 2, '0'), chp FROM j WHERE ch IS NOT NULL
  UNION ALL SELECT market, zone, 5, 'dear_day', strftime(dd, '%Y-%m-%d'), ddp FROM j WHERE dd IS NOT NULL
  UNION ALL SELECT market, zone, 6, 'cheap_day', strftime(cd, '%Y-%m-%d'), cdp FROM j WHERE cd IS NOT NULL
  UNION ALL
  SELECT market, zone, 7, 'basis',
         CASE WHEN mean_price - dam_mean > 10 THEN 'above' WHEN mean_price - dam_mean < -10 THEN 'below' ELSE 'tracking' END,
         mean_price - dam_mean FROM j WHERE dam_mean IS NOT NULL)
SELECT market, zone, row_number() OVER (PARTITION BY market, zone ORDER BY o)::INTEGER AS seq, rule, level, metric
FROM notes WHERE level IS NOT NULL
