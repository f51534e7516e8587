-- Ten cities with the most readings and their share.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), c AS (SELECT city, count(*) AS readings FROM valid GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, city) AS INTEGER) AS rank, city, readings,
       readings / (SELECT sum(readings) FROM c) AS share
FROM c ORDER BY readings DESC, city LIMIT 10
