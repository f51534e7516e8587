-- NaN, infinite, negative and zero readings per city.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
)
SELECT city, count(*) AS readings,
       count(*) FILTER (WHERE isnan(aqi)) AS nan,
       count(*) FILTER (WHERE aqi = 'inf'::DOUBLE) AS pos_inf,
       count(*) FILTER (WHERE aqi = '-inf'::DOUBLE) AS neg_inf,
       count(*) FILTER (WHERE aqi < 0 AND NOT isinf(aqi)) AS negative,
       count(*) FILTER (WHERE aqi = 0) AS zero
FROM valid GROUP BY city
