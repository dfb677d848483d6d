-- Count and share of day-ahead prices in five bands per series.
WITH p AS (SELECT market, zone, price FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL),
b AS (
  SELECT market, zone, CASE WHEN price < 0 THEN 'negative' WHEN price < 50 THEN '0_50' WHEN price < 100 THEN '50_100'
                            WHEN price < 200 THEN '100_200' ELSE '200_plus' END AS band FROM p),
t AS (SELECT market, zone, count(*) AS total FROM p GROUP BY ALL),
grid AS (SELECT market, zone, total, band FROM t, (VALUES ('negative'), ('0_50'), ('50_100'), ('100_200'), ('200_plus')) v(band)),
c AS (SELECT market, zone, band, count(*) AS n FROM b GROUP BY ALL)
SELECT g.market, g.zone, g.band, coalesce(c.n, 0)::BIGINT AS n, 100.0 * coalesce(c.n, 0) / g.total AS pct
FROM grid g LEFT JOIN c USING (market, zone, band)
