-- 30-minute means with gaps of up to 12 windows filled on a straight line.
WITH rec AS (
  SELECT DISTINCT "partition", "offset", key, value, "timestamp" FROM city_readings
), valid AS (
  SELECT decode(key) AS city, CAST(CAST(value AS BIT) AS DOUBLE) AS aqi, epoch_us("timestamp") // 1000 // 1800000 AS w
  FROM rec WHERE key IS NOT NULL AND octet_length(value) = 8
), means AS (
  SELECT city, w, avg(aqi) AS mean FROM valid WHERE isfinite(aqi) GROUP BY ALL
), pairs AS (
  SELECT *, lead(w) OVER (PARTITION BY city ORDER BY w) AS next_w, lead(mean) OVER (PARTITION BY city ORDER BY w) AS next_mean FROM means
), filled AS (
  SELECT city, w, mean, false AS filled FROM means
  UNION ALL
  SELECT city, w + k, mean + (next_mean - mean) * k / (next_w - w), true
  FROM pairs, range(1, 13) AS t(k) WHERE next_w - w - 1 <= 12 AND k < next_w - w
)
SELECT city, make_timestamp(w * 1800000000) AS window_start, mean AS mean_aqi, filled FROM filled
