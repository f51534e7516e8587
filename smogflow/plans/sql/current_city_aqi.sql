-- The latest valid reading of each city (ties: greatest partition, then offset).
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
)
SELECT city, make_timestamp(ts_ms * 1000) AS ts, aqi FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY ts_ms DESC, "partition" DESC, "offset" DESC) AS r
  FROM valid)
WHERE r = 1
