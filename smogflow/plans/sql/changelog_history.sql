-- Update history per city window of the mean changelog.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM window_means
  WHERE octet_length(key) >= 9
), h AS (
  SELECT key, count(*) AS updates, min("timestamp") AS f, max("timestamp") AS l,
         arg_max(coalesce(octet_length(value) <> 8, true), ("timestamp", "partition", "offset")) AS deleted
  FROM rec GROUP BY key
)
SELECT decode(unhex(left(hex(key), 2 * (octet_length(key) - 8)))) AS city,
       make_timestamp(CAST(CAST(unhex(right(hex(key), 16)) AS BIT) AS BIGINT) * 1000) AS window_start,
       updates, make_timestamp(epoch_us(f) // 1000 * 1000) AS first_update,
       make_timestamp(epoch_us(l) // 1000 * 1000) AS last_update, deleted
FROM h
