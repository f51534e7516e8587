-- Count and sum of valid readings per city and 30-minute window.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
)
SELECT city,
       make_timestamp((ts_ms - ts_ms % 1800000) * 1000) AS window_start,
       make_timestamp((ts_ms - ts_ms % 1800000 + 1800000) * 1000) AS window_end,
       count(*) AS n, sum(aqi) AS total
FROM valid
GROUP BY ALL
