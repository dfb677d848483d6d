-- NIV sign changes over the whole period, midnight included, per elapsed day.
WITH imb AS (SELECT DISTINCT * FROM imbalance_prices),
s AS (
  SELECT market, zone, sign(niv) AS sg,
         lag(sign(niv)) OVER (PARTITION BY market, zone ORDER BY start_time, niv) AS prev
  FROM imb WHERE niv IS NOT NULL AND niv <> 0),
f AS (SELECT market, zone, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> sg) AS flips FROM s GROUP BY ALL),
span AS (SELECT market, zone, (epoch(max(start_time)) - epoch(min(start_time))) / 86400.0 AS span_days FROM imb GROUP BY ALL)
SELECT market, zone, coalesce(flips, 0)::BIGINT AS flips, span_days,
       coalesce(flips, 0) / greatest(1.0, span_days) AS flips_per_day
FROM span LEFT JOIN f USING (market, zone)
