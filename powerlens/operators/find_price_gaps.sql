-- Runs of missing five-minute and hourly slots between the first and last filled slot of each series and feed.
WITH slots AS (
  SELECT DISTINCT market, zone, 'imbalance' AS feed, 300 AS step, floor(epoch(start_time) / 300)::BIGINT AS slot FROM imbalance_prices WHERE start_time IS NOT NULL
  UNION ALL
  SELECT DISTINCT market, zone, 'day_ahead', 3600, floor(epoch(start_time) / 3600)::BIGINT FROM dam_prices WHERE start_time IS NOT NULL),
steps AS (SELECT *, lead(slot) OVER (PARTITION BY market, zone, feed ORDER BY slot) AS next FROM slots)
SELECT market, zone, feed, to_timestamp((slot + 1) * step) AS gap_start, to_timestamp(next * step) AS gap_end, next - slot - 1 AS n_missing
FROM steps WHERE next > slot + 1
