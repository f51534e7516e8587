-- The raw topic as text records.
WITH rec AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM raw_records)
SELECT "partition", "offset", make_timestamp(epoch_us("timestamp") // 1000 * 1000) AS ts,
       decode(value) AS payload
FROM rec
