-- Distinct cities and readings per 30-minute window.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
)
SELECT make_timestamp((ts_ms - ts_ms % 1800000) * 1000) AS window_start,
       count(DISTINCT city) AS cities, count(*) AS readings
FROM valid GROUP BY 1
