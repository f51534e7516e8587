-- Readings matched to feeds by display name; unmatched pooled in one row.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), m AS (
  SELECT f.feed_id, f.feed, v.aqi, f.display_name IS NULL AS unmatched
  FROM valid v LEFT JOIN feed_list f ON f.display_name = v.city
)
SELECT f.feed_id, f.feed, count(m.aqi) AS readings,
       avg(m.aqi) FILTER (WHERE NOT isnan(m.aqi) AND NOT isinf(m.aqi)) AS mean_aqi
FROM feed_list f LEFT JOIN m ON m.feed_id = f.feed_id AND NOT m.unmatched
GROUP BY f.feed_id, f.feed
UNION ALL
SELECT NULL, NULL, count(*), avg(aqi) FILTER (WHERE NOT isnan(aqi) AND NOT isinf(aqi))
FROM m WHERE unmatched HAVING count(*) > 0
