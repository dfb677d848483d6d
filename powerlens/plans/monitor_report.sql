-- Monitor view: latest reading, period statistics, strict regime split, spike, flip rate, basis, availability.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
dam AS (SELECT DISTINCT * FROM dam_prices),
li AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY start_time DESC, price DESC NULLS LAST, niv DESC NULLS LAST) AS rn FROM imb) WHERE rn = 1),
ld AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY start_time DESC, price DESC NULLS LAST) AS rn FROM dam) WHERE rn = 1),
st AS (
  SELECT market, zone, count(*) AS n_rows, avg(price) AS mean_price, max(price) AS peak_price, stddev_samp(price) AS sd_price,
         100.0 * count(*) FILTER (WHERE niv < 0) / count(*) AS pct_short,
         avg(price) FILTER (WHERE niv < 0) AS short_mean, avg(price) FILTER (WHERE niv >= 0) AS long_mean
  FROM imb GROUP BY ALL),
sp AS (
  SELECT market, zone, price AS spike_price, start_time AS spike_time FROM (
    SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY price DESC, start_time, niv ASC NULLS LAST) AS rn
    FROM imb WHERE price IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT market, zone, sign(niv) AS sg, lag(sign(niv)) OVER (PARTITION BY market, zone ORDER BY start_time, niv) AS prev
  FROM imb WHERE niv IS NOT NULL AND niv <> 0),
f AS (SELECT market, zone, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS flips FROM s GROUP BY ALL),
span AS (SELECT market, zone, (epoch(max(start_time)) - epoch(min(start_time))) / 86400.0 AS span_days FROM imb GROUP BY ALL),
fr AS (SELECT market, zone, coalesce(flips, 0) / greatest(1.0, span_days) AS flips_per_day FROM span LEFT JOIN f USING (market, zone)),
dm AS (SELECT market, zone, avg(price) AS dam_mean, count(*) AS dam_rows FROM dam GROUP BY ALL),
keys AS (SELECT DISTINCT market, zone FROM imb UNION SELECT DISTINCT market, zone FROM dam)
SELECT k.market, k.zone, timezone('UTC', li.start_time) AS imb_time, li.price AS imb_price, li.niv AS imb_niv,
       CASE WHEN li.market IS NULL THEN NULL WHEN li.niv < 0 THEN 'short' WHEN li.niv > 0 THEN 'long' ELSE 'balanced' END AS imb_state,
       ld.price AS dam_price, li.price - ld.price AS latest_basis,
       st.n_rows::BIGINT AS n_rows, st.mean_price, st.peak_price, st.sd_price,
       CASE WHEN st.market IS NULL THEN NULL WHEN st.mean_price > 0 THEN st.sd_price / st.mean_price ELSE 0.0 END AS cv,
       st.pct_short, st.short_mean, st.long_mean,
       sp.spike_price, timezone('UTC', sp.spike_time) AS spike_time,
       CASE WHEN sp.spike_price IS NULL THEN NULL WHEN st.mean_price > 0 THEN sp.spike_price / st.mean_price ELSE 1.0 END AS spike_ratio,
       fr.flips_per_day, st.mean_price - dm.dam_mean AS basis,
       CASE WHEN coalesce(st.n_rows, 0) > 0 AND coalesce(dm.dam_rows, 0) > 0 THEN 'both'
            WHEN coalesce(st.n_rows, 0) > 0 THEN 'imbalance_only'
            WHEN coalesce(dm.dam_rows, 0) > 0 THEN 'day_ahead_only' ELSE 'none' END AS availability
FROM keys k
LEFT JOIN li USING (market, zone) LEFT JOIN ld USING (market, zone) LEFT JOIN st USING (market, zone)
LEFT JOIN sp USING (market, zone) LEFT JOIN fr USING (market, zone) LEFT JOIN dm USING (market, zone)
