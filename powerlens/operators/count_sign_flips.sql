-- NIV sign changes between consecutive non-zero readings within each series and UTC day.
WITH r AS (
  SELECT market, zone, CAST(timezone('UTC', start_time) AS DATE) AS day, start_time, niv
  FROM (SELECT DISTINCT * FROM imbalance_prices)),
s AS (
  SELECT market, zone, day, sign(niv) AS sg,
         lag(sign(niv)) OVER (PARTITION BY market, zone, day ORDER BY start_time, niv) AS prev
  FROM r WHERE niv IS NOT NULL AND niv <> 0),
f AS (SELECT market, zone, day, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS flips FROM s GROUP BY ALL),
days AS (SELECT DISTINCT market, zone, day FROM r)
SELECT market, zone, day, coalesce(flips, 0)::BIGINT AS flips FROM days LEFT JOIN f USING (market, zone, day)
