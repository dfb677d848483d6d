-- Daily cost of contracted volumes at imbalance prices, and their capture rate against day-ahead.
WITH price AS (SELECT market, zone, start_time, avg(price) AS price FROM (SELECT DISTINCT * FROM imbalance_prices) WHERE price IS NOT NULL GROUP BY ALL),
dam AS (SELECT market, zone, timezone('UTC', start_time)::DATE AS day, avg(price) AS dam_mean FROM (SELECT DISTINCT * FROM dam_prices) WHERE price IS NOT NULL GROUP BY ALL),
days AS (
  SELECT market, zone, timezone('UTC', start_time)::DATE AS day, sum(contracted_mwh) AS contracted_mwh,
    coalesce(sum(contracted_mwh) FILTER (price IS NOT NULL), 0) AS priced_mwh, sum(contracted_mwh * price) AS cost_eur
  FROM (SELECT DISTINCT * FROM position_volumes WHERE contracted_mwh > 0) LEFT JOIN price USING (market, zone, start_time) GROUP BY ALL)
SELECT market, zone, day, contracted_mwh, priced_mwh, cost_eur, cost_eur / nullif(priced_mwh, 0) AS weighted_price, dam_mean,
  CASE WHEN dam_mean > 0 THEN 100 * cost_eur / nullif(priced_mwh, 0) / dam_mean END AS capture_pct
FROM days LEFT JOIN dam USING (market, zone, day)
