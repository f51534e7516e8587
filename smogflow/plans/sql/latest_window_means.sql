-- Current table of the mean changelog: last record per key, tombstones deleting.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM window_means
  WHERE octet_length(key) >= 9
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS r
    FROM rec) WHERE r = 1 AND octet_length(value) = 8
), d AS (
  SELECT *, CAST(CAST(unhex(right(hex(key), 16)) AS BIT) AS BIGINT) AS ws FROM last
)
SELECT decode(unhex(left(hex(key), 2 * (octet_length(key) - 8)))) AS city,
       make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 1800000) * 1000) AS window_end,
       CAST(CAST(value AS BIT) AS DOUBLE) AS mean_aqi,
       make_timestamp(epoch_us("timestamp") // 1000 * 1000) AS updated_at
FROM d
