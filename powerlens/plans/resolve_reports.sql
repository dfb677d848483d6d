-- Each due report matched to its chosen accepted download, or flagged failed or missing.
WITH s AS (SELECT DISTINCT market, zone FROM report_files),
d AS (SELECT market, zone, unnest(generate_series(DATE '2025-12-18', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day FROM s),
due AS (
  SELECT market, zone, day, 'imbalance' AS kind, 'IMB5_' || zone || '_' || strftime(day + i * INTERVAL 5 MINUTE, '%Y%m%d%H%M') || '.xml' AS name
  FROM d, range(288) t(i)
  UNION ALL
  SELECT market, zone, day, 'day_ahead', 'DA60_' || zone || '_' || strftime(day + INTERVAL 1 DAY, '%Y%m%d') || '.xml' FROM d),
ok AS (
  SELECT *, row_number() OVER (PARTITION BY market, zone, name ORDER BY CASE location WHEN 'primary' THEN 1 WHEN 'archive' THEN 2 ELSE 3 END,
                                fetched_at DESC, doc_id) AS rn
  FROM report_files WHERE status = 200 AND body IS NOT NULL AND length(body) > 500),
anyd AS (SELECT DISTINCT market, zone, name FROM report_files)
SELECT u.market, u.zone, u.day, u.kind, u.name,
       CASE WHEN ok.doc_id IS NOT NULL THEN 'accepted' WHEN a.name IS NOT NULL THEN 'failed' ELSE 'missing' END AS outcome,
       ok.doc_id, ok.location
FROM due u
LEFT JOIN ok ON ok.market = u.market AND ok.zone = u.zone AND ok.name = u.name AND ok.rn = 1
LEFT JOIN anyd a ON a.market = u.market AND a.zone = u.zone AND a.name = u.name
