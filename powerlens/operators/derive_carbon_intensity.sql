-- Hourly carbon intensity derived from emission and generation where a series lacks the feed.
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
  FROM readings GROUP BY market, zone, ts),
hagg AS (SELECT market, zone, date_trunc('hour', ts) AS hour, avg(generation_mw) AS generation_mw, avg(wind_mw) AS wind_mw, avg(wind_forecast_mw) AS wind_forecast_mw, avg(demand_mw) AS demand_mw, avg(demand_forecast_mw) AS demand_forecast_mw, avg(co2_intensity) AS co2_intensity, avg(co2_emission) AS co2_emission, avg(interconnection_net_mw) AS interconnection_net_mw, avg(link_a_mw) AS link_a_mw, avg(link_b_mw) AS link_b_mw FROM aligned GROUP BY ALL),
hspine AS (SELECT market, zone, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM (SELECT market, zone, min(hour) AS h0, max(hour) AS h1 FROM hagg GROUP BY market, zone)),
hourly AS (SELECT s.market, s.zone, s.hour, a.generation_mw, a.wind_mw, a.wind_forecast_mw, a.demand_mw, a.demand_forecast_mw, a.co2_intensity, a.co2_emission, a.interconnection_net_mw, a.link_a_mw, a.link_b_mw FROM hspine s LEFT JOIN hagg a USING (market, zone, hour)),
feedcheck AS (SELECT market, zone, count(co2_intensity) = 0 AS missing FROM hourly GROUP BY ALL),
derived AS (SELECT h.* REPLACE (CASE WHEN c.missing THEN CASE WHEN h.generation_mw IS NULL OR h.generation_mw = 0 OR h.co2_emission IS NULL THEN NULL ELSE greatest(0.0, h.co2_emission / h.generation_mw * 1000) END ELSE h.co2_intensity END AS co2_intensity), c.missing AS derived FROM hourly h JOIN feedcheck c USING (market, zone))
SELECT market, zone, hour, generation_mw, co2_emission, co2_intensity, derived FROM derived
