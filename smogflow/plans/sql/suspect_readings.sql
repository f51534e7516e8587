-- Readings that are not finite, negative, or further from the median of their city's day than 6 times the median distance.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city, make_timestamp(epoch_us("timestamp") // 1000 * 1000) AS ts,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi
  FROM rec WHERE key IS NOT NULL AND octet_length(value) = 8
), medians AS (
  SELECT city, CAST(ts AS DATE) AS day, median(aqi) AS median_aqi FROM valid WHERE isfinite(aqi) GROUP BY ALL
), spreads AS (
  SELECT m.city, m.day, m.median_aqi, median(abs(v.aqi - m.median_aqi)) AS spread
  FROM valid v JOIN medians m ON v.city = m.city AND CAST(v.ts AS DATE) = m.day WHERE isfinite(v.aqi) GROUP BY ALL
), judged AS (
  SELECT v.*, s.median_aqi,
         CASE WHEN NOT isfinite(aqi) THEN 'not_finite' WHEN aqi < 0 THEN 'negative'
              WHEN abs(aqi - s.median_aqi) > 6 * s.spread + 1e-9 THEN 'spike' END AS reason
  FROM valid v LEFT JOIN spreads s ON v.city = s.city AND CAST(v.ts AS DATE) = s.day
)
SELECT "partition", "offset", city, ts, aqi, median_aqi, reason FROM judged WHERE reason IS NOT NULL
