-- One row per scenario listed in each status-200 catalog, with id, name, description and publication time.
WITH c AS (SELECT doc_id, market, zone, fetched_at, body FROM scenario_catalogs WHERE status = 200 AND body IS NOT NULL),
j AS (
  SELECT *, CASE WHEN json_valid(body) THEN
              CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$') WHEN 'OBJECT' THEN json_extract(body, '$.data.getScenarios') END
            END AS items
  FROM c),
i AS (SELECT doc_id, market, zone, fetched_at, items, unnest(range(json_array_length(items)::BIGINT)) AS pos FROM j WHERE json_type(items) = 'ARRAY'),
x AS (SELECT doc_id, market, zone, fetched_at, pos, json_extract(items, '$[' || pos || ']') AS it FROM i)
SELECT doc_id, market, zone, timezone('UTC', fetched_at) AS fetched_at, pos::INTEGER AS position,
       coalesce(nullif(json_extract_string(it, '$.scenarioGlobalId'), ''), nullif(json_extract_string(it, '$.id'), '')) AS scenario_id,
       json_extract_string(it, '$.name') AS name,
       coalesce(nullif(json_extract_string(it, '$.description'), ''), nullif(json_extract_string(it, '$.longDescription'), '')) AS description,
       coalesce(timezone('UTC', try_cast(trim(json_extract_string(it, '$.publicationDate')) AS TIMESTAMPTZ)), TIMESTAMP '2000-01-01') AS published_at
FROM x
