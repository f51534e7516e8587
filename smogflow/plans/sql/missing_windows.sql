-- Windows without readings between each city's first and last window.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), w AS (SELECT DISTINCT city, ts_ms - ts_ms % 1800000 AS ws FROM valid)
SELECT city, make_timestamp(min(ws) * 1000) AS first_window,
       make_timestamp(max(ws) * 1000) AS last_window,
       count(*) AS windows_with_data,
       (max(ws) - min(ws)) // 1800000 + 1 - count(*) AS missing_windows
FROM w GROUP BY city
