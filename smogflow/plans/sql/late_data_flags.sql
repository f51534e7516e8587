-- Stream time and late flag of every valid reading.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), flagged AS (
  SELECT *, ts_ms - ts_ms % 1800000 + 1800000 AS we_ms,
         max(ts_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM valid
)
SELECT "partition", "offset", city, make_timestamp(ts_ms * 1000) AS ts,
       make_timestamp(we_ms * 1000) AS window_end,
       make_timestamp(stream_ms * 1000) AS stream_time,
       we_ms <= stream_ms - 84600000 AS is_late
FROM flagged
