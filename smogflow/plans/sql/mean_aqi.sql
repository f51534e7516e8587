-- Windowed mean with late records dropped by per-partition stream time
-- (grace 23 h 30 min = 84,600,000 ms).
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), flagged AS (
  SELECT *, ts_ms - ts_ms % 1800000 AS ws_ms,
         max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid
)
SELECT city,
       make_timestamp(ws_ms * 1000) AS window_start,
       make_timestamp((ws_ms + 1800000) * 1000) AS window_end,
       count(*) AS n, sum(aqi) AS total, sum(aqi) / count(*) AS mean_aqi
FROM flagged
WHERE NOT (ws_ms + 1800000 <= stream_ms - 84600000)
GROUP BY ALL
