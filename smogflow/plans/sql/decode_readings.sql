-- Every readings-topic record decoded, with the reason it cannot be.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
)
SELECT "partition", "offset", make_timestamp(epoch_us("timestamp") // 1000 * 1000) AS ts,
       decode(key) AS city,
       CASE WHEN key IS NOT NULL AND octet_length(value) = 8
            THEN CAST(CAST(value AS BIT) AS DOUBLE) END AS aqi,
       CASE WHEN key IS NULL THEN 'null_key'
            WHEN value IS NULL OR octet_length(value) <> 8 THEN 'bad_value' END AS reject_reason
FROM rec
