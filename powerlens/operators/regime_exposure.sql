-- Short and long shares and regime mean prices per series under the three null-NIV rules.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
c AS (
  SELECT market, zone, count(*) AS n_all, count(niv) AS n_niv, count(*) FILTER (WHERE niv < 0) AS n_short,
         avg(price) FILTER (WHERE niv < 0) AS short_mean,
         avg(price) FILTER (WHERE niv >= 0) AS long_mean,
         avg(price) FILTER (WHERE niv >= 0 OR niv IS NULL) AS long_or_null_mean
  FROM imb GROUP BY market, zone),
r AS (
  SELECT market, zone, 'strict' AS rule, 100.0 * n_short / nullif(n_all, 0) AS pct_short, short_mean, long_mean FROM c
  UNION ALL
  SELECT market, zone, 'drop', 100.0 * n_short / nullif(n_niv, 0), short_mean, long_mean FROM c
  UNION ALL
  SELECT market, zone, 'complement', 100.0 * n_short / nullif(n_all, 0), short_mean, long_or_null_mean FROM c)
SELECT market, zone, rule, pct_short, 100.0 - pct_short AS pct_long, short_mean, long_mean FROM r
