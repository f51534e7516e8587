-- Running mean of each city window after every kept reading.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), kept AS (
  SELECT * FROM (
    SELECT *, ts_ms - ts_ms % 1800000 AS ws_ms,
           max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
    FROM valid)
  WHERE NOT (ws_ms + 1800000 <= stream_ms - 84600000)
)
SELECT "partition", "offset", city, make_timestamp(ws_ms * 1000) AS window_start,
       count(*) OVER w AS n, sum(aqi) OVER w / count(*) OVER w AS mean_aqi
FROM kept
WINDOW w AS (PARTITION BY city, ws_ms ORDER BY "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
