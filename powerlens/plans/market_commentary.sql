-- Rule-based observations per series in fixed order: direction, volatility, spike, flips, basis.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
dam AS (SELECT DISTINCT * FROM dam_prices),
st AS (
  SELECT market, zone, count(price) AS n_prices,
         100.0 * count(*) FILTER (WHERE niv < 0) / nullif(count(niv), 0) AS pct_short,
         CASE WHEN avg(price) > 0 THEN stddev_samp(price) / avg(price) ELSE 0.0 END AS cv,
         CASE WHEN avg(price) > 0 THEN max(price) / avg(price) ELSE 1.0 END AS ratio,
         avg(price) AS imb_mean
  FROM imb GROUP BY ALL),
s AS (
  SELECT market, zone, sign(niv) AS sg, lag(sign(niv)) OVER (PARTITION BY market, zone ORDER BY start_time, niv) AS prev
  FROM imb WHERE niv IS NOT NULL AND niv <> 0),
f AS (SELECT market, zone, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS flips FROM s GROUP BY ALL),
span AS (SELECT market, zone, (epoch(max(start_time)) - epoch(min(start_time))) / 86400.0 AS span_days FROM imb GROUP BY ALL),
fr AS (SELECT market, zone, coalesce(flips, 0) / greatest(1.0, span_days) AS fpd FROM span LEFT JOIN f USING (market, zone)),
dm AS (SELECT market, zone, avg(price) AS dam_mean FROM dam GROUP BY ALL),
keys AS (SELECT DISTINCT market, zone FROM imb UNION SELECT DISTINCT market, zone FROM dam),
j AS (SELECT k.market, k.zone, st.*, fr.fpd, dm.dam_mean FROM keys k LEFT JOIN st USING (market, zone) LEFT JOIN fr USING (market, zone) LEFT JOIN dm USING (market, zone)),
r AS (
  SELECT market, zone, 0 AS o, 'insufficient_data' AS rule, NULL AS level, NULL::DOUBLE AS metric FROM j WHERE coalesce(n_prices, 0) = 0
  UNION ALL SELECT market, zone, 1, 'direction', CASE WHEN pct_short > 65 THEN 'short' WHEN pct_short < 35 THEN 'long' ELSE 'mixed' END, pct_short FROM j WHERE n_prices > 0
  UNION ALL SELECT market, zone, 2, 'volatility', CASE WHEN cv > 0.9 THEN 'high' WHEN cv > 0.45 THEN 'moderate' ELSE 'contained' END, cv FROM j WHERE n_prices > 0
  UNION ALL SELECT market, zone, 3, 'spike', CASE WHEN ratio > 3 THEN 'significant' ELSE 'elevated' END, ratio FROM j WHERE n_prices > 0 AND ratio > 1.8
  UNION ALL SELECT market, zone, 4, 'flips', CASE WHEN fpd > 25 THEN 'high' ELSE 'moderate' END, fpd FROM j WHERE n_prices > 0 AND fpd > 12
  UNION ALL SELECT market, zone, 5, 'basis', CASE WHEN imb_mean - dam_mean > 15 THEN 'above' WHEN imb_mean - dam_mean < -15 THEN 'below' ELSE 'tracking' END,
                   imb_mean - dam_mean FROM j WHERE n_prices > 0 AND dam_mean IS NOT NULL)
SELECT market, zone, row_number() OVER (PARTITION BY market, zone ORDER BY o)::INTEGER AS seq, rule, level, metric FROM r
