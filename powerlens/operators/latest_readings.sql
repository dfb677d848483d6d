-- The 96 newest intervals per series, newest first, with direction and the largest absolute NIV.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY start_time DESC, price DESC NULLS LAST, niv DESC NULLS LAST) AS rank
  FROM (SELECT DISTINCT * FROM imbalance_prices)),
top AS (SELECT * FROM r WHERE rank <= 96),
m AS (SELECT market, zone, max(abs(niv)) AS mx FROM top GROUP BY market, zone)
SELECT t.market, t.zone, t.rank::INTEGER AS rank, timezone('UTC', t.start_time) AS start_time, t.price, t.niv,
       CASE WHEN t.niv < 0 THEN 'short' ELSE 'long' END AS direction,
       CASE WHEN coalesce(m.mx, 0) = 0 THEN 1.0 ELSE m.mx END AS max_abs_niv
FROM top t JOIN m USING (market, zone)
