-- Records, null values and payload bytes per UTC day of the raw topic.
WITH rec AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM raw_records)
SELECT CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS total_bytes, max(octet_length(value)) AS max_bytes
FROM rec GROUP BY 1
