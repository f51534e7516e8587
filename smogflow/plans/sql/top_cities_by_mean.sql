-- Ten cities with the highest mean of finite values.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), c AS (
  SELECT city, count(*) AS readings, avg(aqi) AS mean_aqi FROM valid
  WHERE NOT isnan(aqi) AND NOT isinf(aqi) GROUP BY city
)
SELECT CAST(row_number() OVER (ORDER BY mean_aqi DESC, city) AS INTEGER) AS rank, city, readings, mean_aqi
FROM c ORDER BY mean_aqi DESC, city LIMIT 10
