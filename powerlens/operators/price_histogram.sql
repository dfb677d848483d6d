-- Day-ahead price counts in 40 equal-width bins between each series' min and max price.
WITH p AS (SELECT market, zone, price FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL),
b AS (SELECT market, zone, min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 40 AS w FROM p GROUP BY ALL),
raw AS (SELECT p.market, p.zone, p.price, b.lo, b.w, least(greatest(floor((p.price - b.lo) / nullif(b.w, 0)), 0), 39)::INTEGER AS r FROM p JOIN b USING (market, zone)),
binned AS (
  SELECT market, zone,
         CASE WHEN w = 0 THEN 0
              WHEN price < lo + r * w THEN greatest(r - 1, 0)
              WHEN r < 39 AND price >= lo + (r + 1) * w THEN r + 1
              ELSE r END AS bin
  FROM raw),
c AS (SELECT market, zone, bin, count(*) AS n FROM binned GROUP BY ALL),
spine AS (SELECT market, zone, lo, w, unnest(generate_series(0, CASE WHEN w = 0 THEN 0 ELSE 39 END)) AS bin FROM b)
SELECT s.market, s.zone, s.bin::INTEGER AS bin, s.lo + s.bin * s.w AS bin_low, s.lo + (s.bin + 1) * s.w AS bin_high,
       coalesce(c.n, 0)::BIGINT AS n
FROM spine s LEFT JOIN c USING (market, zone, bin)
