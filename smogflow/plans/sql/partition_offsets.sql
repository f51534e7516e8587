-- Offset range, gaps and time range per topic partition.
WITH t AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM raw_records
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM city_readings
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM window_means)
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       make_timestamp(epoch_us(min("timestamp")) // 1000 * 1000) AS min_ts,
       make_timestamp(epoch_us(max("timestamp")) // 1000 * 1000) AS max_ts
FROM t GROUP BY topic, "partition"
