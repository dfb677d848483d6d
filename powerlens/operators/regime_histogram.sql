-- Imbalance price counts in 50 shared bins per series, split into short and not-short intervals.
WITH p AS (
  SELECT market, zone, price, CASE WHEN niv < 0 THEN 'short' ELSE 'not_short' END AS regime
  FROM (SELECT DISTINCT * FROM imbalance_prices) WHERE price IS NOT NULL),
b AS (SELECT market, zone, min(price) AS lo, (max(price) - min(price)) / 50 AS w FROM p GROUP BY ALL),
raw AS (SELECT p.*, b.lo, b.w, least(greatest(floor((p.price - b.lo) / nullif(b.w, 0)), 0), 49)::INTEGER AS r FROM p JOIN b USING (market, zone)),
binned AS (
  SELECT market, zone, regime,
         CASE WHEN w = 0 THEN 0
              WHEN price < lo + r * w THEN greatest(r - 1, 0)
              WHEN r < 49 AND price >= lo + (r + 1) * w THEN r + 1
              ELSE r END AS bin
  FROM raw),
c AS (SELECT market, zone, regime, bin, count(*) AS n FROM binned GROUP BY ALL),
spine AS (
  SELECT market, zone, lo, w, regime, unnest(generate_series(0, CASE WHEN w = 0 THEN 0 ELSE 49 END)) AS bin
  FROM b, (VALUES ('short'), ('not_short')) v(regime))
SELECT s.market, s.zone, s.regime, s.bin::INTEGER AS bin, s.lo + s.bin * s.w AS bin_low, s.lo + (s.bin + 1) * s.w AS bin_high,
       coalesce(c.n, 0)::BIGINT AS n
FROM spine s LEFT JOIN c USING (market, zone, regime, bin)
