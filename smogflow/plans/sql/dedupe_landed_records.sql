-- One row per readings-topic record.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM city_readings
