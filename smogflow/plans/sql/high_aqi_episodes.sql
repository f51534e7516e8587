-- Unbroken spells of 30-minute windows with a mean above 100, per city.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT "partition", "offset", decode(key) AS city,
         CAST(CAST(value AS BIT) AS DOUBLE) AS aqi,
         epoch_us("timestamp") // 1000 AS ts_ms
  FROM rec
  WHERE key IS NOT NULL AND octet_length(value) = 8
), high AS (
  SELECT city, ts_ms - ts_ms % 1800000 AS ws, sum(aqi) / count(*) AS mean_aqi
  FROM valid GROUP BY 1, 2
  HAVING NOT isnan(sum(aqi)) AND sum(aqi) / count(*) > 100 * (1 + 1e-9)
), marked AS (
  SELECT *, CASE WHEN lag(ws) OVER (PARTITION BY city ORDER BY ws) = ws - 1800000 THEN 0 ELSE 1 END AS begins
  FROM high
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY city ORDER BY ws) AS spell FROM marked
)
SELECT city, make_timestamp(min(ws) * 1000) AS episode_start,
       make_timestamp((max(ws) + 1800000) * 1000) AS episode_end,
       count(*) AS windows, max(mean_aqi) AS peak_aqi
FROM numbered GROUP BY city, spell
