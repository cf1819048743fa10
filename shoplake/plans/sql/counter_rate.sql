-- Per-second increase of scorer_requests_total per series over the trailing 300 seconds.
WITH s AS (
  SELECT job, instance, ts, value FROM metric_samples
  WHERE metric = 'scorer_requests_total' AND value IS NOT NULL),
d AS (
  SELECT *, lag(value) OVER (PARTITION BY job, instance ORDER BY ts) AS pv,
            lag(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS pts
  FROM s)
SELECT a.job, a.instance, a.ts,
       CASE WHEN count(*) >= 2 THEN
         sum(CASE WHEN b.pts >= a.ts - INTERVAL 300 SECOND
                  THEN CASE WHEN b.value >= b.pv THEN b.value - b.pv ELSE b.value END
                  ELSE 0 END)
         / ((epoch_us(a.ts) - epoch_us(min(b.ts))) / 1000000.0) END AS rate
FROM s a JOIN d b
  ON a.job = b.job AND a.instance = b.instance
 AND b.ts BETWEEN a.ts - INTERVAL 300 SECOND AND a.ts
GROUP BY a.job, a.instance, a.ts
