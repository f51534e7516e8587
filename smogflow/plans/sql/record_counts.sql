-- Rows and distinct records per topic.
WITH t AS (
  SELECT topic, "partition", "offset" FROM raw_records
  UNION ALL SELECT topic, "partition", "offset" FROM city_readings
  UNION ALL SELECT topic, "partition", "offset" FROM window_means
)
SELECT topic, count(*) AS rows, count(DISTINCT ("partition", "offset")) AS records FROM t GROUP BY topic
