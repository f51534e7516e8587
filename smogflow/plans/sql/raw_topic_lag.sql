-- Time from record time to first landing, per partition of the raw topic.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM raw_records
), landed AS (
  SELECT "partition", "offset", min(landed_at) AS landed_at FROM raw_landings GROUP BY ALL
), lags AS (
  SELECT "partition", epoch_us(landed_at) // 1000 - epoch_us("timestamp") // 1000 AS lag_ms
  FROM rec LEFT JOIN landed USING ("partition", "offset")
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY lag_ms NULLS LAST) AS r,
         count(lag_ms) OVER (PARTITION BY "partition") AS n
  FROM lags
)
SELECT "partition", count(*) AS records, count(*) - count(lag_ms) AS unlogged,
       min(lag_ms) AS min_lag_ms, avg(lag_ms) AS mean_lag_ms,
       min(lag_ms) FILTER (WHERE 100 * r >= 95 * n) AS p95_lag_ms, max(lag_ms) AS max_lag_ms
FROM ranked GROUP BY "partition"
