-- Every well-formed mean-changelog record decoded.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM window_means
  WHERE octet_length(key) >= 9
), d AS (
  SELECT *, CAST(CAST(unhex(right(hex(key), 16)) AS BIT) AS BIGINT) AS ws FROM rec
)
SELECT "partition", "offset", make_timestamp(epoch_us("timestamp") // 1000 * 1000) AS ts,
       decode(unhex(left(hex(key), 2 * (octet_length(key) - 8)))) AS city,
       make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 1800000) * 1000) AS window_end,
       CASE WHEN octet_length(value) = 8 THEN CAST(CAST(value AS BIT) AS DOUBLE) END AS mean_aqi
FROM d
