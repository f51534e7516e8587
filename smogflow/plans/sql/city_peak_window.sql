-- Each city's window with the highest mean (ties: earliest window).
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), m AS (
  SELECT city, ts_ms - ts_ms % 1800000 AS ws, count(*) AS n, sum(aqi) / count(*) AS mean_aqi
  FROM valid GROUP BY 1, 2
)
SELECT city, make_timestamp(ws * 1000) AS window_start, n, mean_aqi FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY mean_aqi DESC, ws) AS r
  FROM m WHERE NOT isnan(mean_aqi))
WHERE r = 1
