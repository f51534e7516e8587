-- Per city and UTC day: readings, mean and min / max of non-NaN values.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
)
SELECT city, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS n,
       sum(aqi) / count(*) AS mean_aqi,
       min(aqi) FILTER (WHERE NOT isnan(aqi)) AS min_aqi,
       max(aqi) FILTER (WHERE NOT isnan(aqi)) AS max_aqi
FROM valid
GROUP BY ALL
