-- Ranked scenarios labelled Central, High, Low or Scenario, with undated publications flagged.
WITH c AS (SELECT doc_id, market, zone, fetched_at, body FROM scenario_catalogs WHERE status = 200 AND body IS NOT NULL),
j AS (
  SELECT *, CASE WHEN json_valid(body) THEN
              CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$') WHEN 'OBJECT' THEN json_extract(body, '$.data.getScenarios') END
            END AS items
  FROM c),
i AS (SELECT doc_id, market, zone, fetched_at, items, unnest(range(json_array_length(items)::BIGINT)) AS pos FROM j WHERE json_type(items) = 'ARRAY'),
x AS (SELECT doc_id, market, zone, fetched_at, pos, json_extract(items, '$[' || pos || ']') AS it FROM i),
parsed AS (SELECT doc_id, market, zone, timezone('UTC', fetched_at) AS fetched_at, pos::INTEGER AS position,
       coalesce(nullif(json_extract_string(it, '$.scenarioGlobalId'), ''), nullif(json_extract_string(it, '$.id'), '')) AS scenario_id,
       json_extract_string(it, '$.name') AS name,
       coalesce(nullif(json_extract_string(it, '$.description'), ''), nullif(json_extract_string(it, '$.longDescription'), '')) AS description,
       coalesce(timezone('UTC', try_cast(trim(json_extract_string(it, '$.publicationDate')) AS TIMESTAMPTZ)), TIMESTAMP '2000-01-01') AS published_at
FROM x),
latest AS (
  SELECT doc_id FROM (
    SELECT doc_id, row_number() OVER (PARTITION BY market, zone ORDER BY fetched_at DESC, doc_id) AS rn
    FROM scenario_catalogs WHERE status = 200) WHERE rn = 1),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY market, zone ORDER BY published_at DESC, position)::INTEGER AS rank
  FROM parsed p WHERE doc_id IN (SELECT doc_id FROM latest)),
dflt AS (
  SELECT market, zone, coalesce(min(rank) FILTER (WHERE lower(name) LIKE '%central%'), 1) AS d FROM ranked GROUP BY ALL)
SELECT market, zone, rank, scenario_id, name,
       CASE WHEN lower(name) LIKE '%central%' THEN 'Central' WHEN lower(name) LIKE '%high%' THEN 'High'
            WHEN lower(name) LIKE '%low%' THEN 'Low' ELSE 'Scenario' END AS scenario_type,
       year(published_at) <= 2000 AS undated
FROM ranked
