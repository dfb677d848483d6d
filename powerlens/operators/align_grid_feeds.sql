-- Grid feeds side by side: one row per series and timestamp with one column per metric.
WITH f AS (
  SELECT doc_id, market, zone, feed, regexp_split_to_array(body, '\r?\n') AS lines
  FROM grid_files WHERE status = 200 AND body IS NOT NULL AND trim(body) NOT IN ('', 'Invalid Operation')),
h AS (
  SELECT doc_id, market, zone, feed, lines,
         list_filter(range(2, len(string_split(lines[1], ',')) + 1), lambda j: upper(trim(string_split(lines[1], ',')[j])) <> 'REGION') AS vc
  FROM f),
l AS (SELECT doc_id, market, zone, feed, vc, unnest(lines[2:]) AS line FROM h),
d AS (
  SELECT doc_id, market, zone, feed, vc, string_split(line, ',') AS cells,
         try_strptime(trim(string_split(line, ',')[1]), '%d %B %Y %H:%M') AS ts
  FROM l),
fc AS (SELECT DISTINCT feed, position, metric FROM feed_columns),
r AS (
  SELECT d.doc_id, d.market, d.zone, d.feed, d.ts, fc.metric, TRY_CAST(trim(d.cells[d.vc[fc.position]]) AS DOUBLE) AS v
  FROM d JOIN fc ON d.feed = fc.feed
  WHERE d.ts IS NOT NULL AND d.vc[fc.position] IS NOT NULL)
, readings AS (SELECT doc_id, market, zone, feed, ts, metric, CASE WHEN isnan(v) THEN NULL ELSE v END AS value FROM r),
aligned AS (
  SELECT market, zone, ts,
       avg(value) FILTER (WHERE metric = 'generation_mw') AS generation_mw,
       avg(value) FILTER (WHERE metric = 'wind_mw') AS wind_mw,
       avg(value) FILTER (WHERE metric = 'wind_forecast_mw') AS wind_forecast_mw,
       avg(value) FILTER (WHERE metric = 'demand_mw') AS demand_mw,
       avg(value) FILTER (WHERE metric = 'demand_forecast_mw') AS demand_forecast_mw,
       avg(value) FILTER (WHERE metric = 'co2_intensity') AS co2_intensity,
       avg(value) FILTER (WHERE metric = 'co2_emission') AS co2_emission,
       avg(value) FILTER (WHERE metric = 'interconnection_net_mw') AS interconnection_net_mw,
       avg(value) FILTER (WHERE metric = 'link_a_mw') AS link_a_mw,
       avg(value) FILTER (WHERE metric = 'link_b_mw') AS link_b_mw
  FROM readings GROUP BY market, zone, ts)
SELECT market, zone, ts, generation_mw, wind_mw, wind_forecast_mw, demand_mw, demand_forecast_mw, co2_intensity, co2_emission, interconnection_net_mw, link_a_mw, link_b_mw FROM aligned
