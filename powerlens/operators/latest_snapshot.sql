-- Latest imbalance reading and state beside the latest day-ahead price per series.
WITH imb AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY start_time DESC, price DESC NULLS LAST, niv DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM imbalance_prices)),
dam AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone ORDER BY start_time DESC, price DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM dam_prices)),
i AS (SELECT * FROM imb WHERE rn = 1),
d AS (SELECT * FROM dam WHERE rn = 1)
SELECT coalesce(i.market, d.market) AS market, coalesce(i.zone, d.zone) AS zone,
       timezone('UTC', i.start_time) AS imb_time, i.price AS imb_price, i.niv AS imb_niv,
       CASE WHEN i.market IS NULL THEN NULL WHEN i.niv < 0 THEN 'short' WHEN i.niv > 0 THEN 'long' ELSE 'balanced' END AS imb_state,
       timezone('UTC', d.start_time) AS dam_time, d.price AS dam_price, i.price - d.price AS basis
FROM i FULL JOIN d ON i.market = d.market AND i.zone = d.zone
