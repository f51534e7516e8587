-- Log compaction: highest offset per partition and key, tombstones dropped.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, max("offset") OVER (PARTITION BY "partition", key) AS top FROM window_means
) WHERE "offset" = top AND value IS NOT NULL
