-- Reports due per landed series and day, 2025-12-18 to 2025-12-31: 288 imbalance files and one day-ahead file at two locations.
WITH s AS (SELECT DISTINCT market, zone FROM report_files),
d AS (SELECT market, zone, unnest(generate_series(DATE '2025-12-18', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day FROM s),
imb AS (
  SELECT market, zone, day, 'imbalance' AS kind,
         'IMB5_' || zone || '_' || strftime(day + i * INTERVAL 5 MINUTE, '%Y%m%d%H%M') || '.xml' AS name,
         'primary' AS location, 1 AS priority
  FROM d, range(288) t(i)),
dam AS (
  SELECT market, zone, day, 'day_ahead' AS kind, 'DA60_' || zone || '_' || strftime(day + INTERVAL 1 DAY, '%Y%m%d') || '.xml' AS name,
         loc AS location, prio AS priority
  FROM d, (VALUES ('primary', 1), ('archive', 2)) v(loc, prio))
SELECT market, zone, day, kind, name, location, priority::INTEGER AS priority FROM imb
UNION ALL
SELECT market, zone, day, kind, name, location, priority::INTEGER FROM dam
