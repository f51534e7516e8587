-- Every record with its 30-minute window.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", epoch_us("timestamp") // 1000 AS ts_ms FROM city_readings
)
SELECT "partition", "offset", make_timestamp(ts_ms * 1000) AS ts,
       make_timestamp((ts_ms - ts_ms % 1800000) * 1000) AS window_start,
       make_timestamp((ts_ms - ts_ms % 1800000 + 1800000) * 1000) AS window_end
FROM rec
