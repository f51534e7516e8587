-- Each topic partition from its first record at or after 2025-06-20 UTC.
WITH rec AS (
  SELECT DISTINCT * FROM raw_records UNION ALL SELECT DISTINCT * FROM city_readings UNION ALL SELECT DISTINCT * FROM window_means
), first AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM rec WHERE epoch_us("timestamp") >= 1750377600000000 GROUP BY ALL
)
SELECT key, value, rec.topic, rec."partition", "offset", "timestamp", "timestampType"
FROM rec JOIN first ON rec.topic = first.topic AND rec."partition" = first."partition" WHERE "offset" >= first_offset
