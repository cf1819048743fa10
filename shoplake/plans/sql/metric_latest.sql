-- Latest non-null value per series at 2024-07-15, with the number of such series per metric.
WITH l AS (
  SELECT metric, job, instance, max(ts) AS last_ts, arg_max(value, ts) AS last_value
  FROM metric_samples
  WHERE value IS NOT NULL AND ts <= TIMESTAMP '2024-07-15 00:00:00'
  GROUP BY metric, job, instance)
SELECT metric, job, instance, last_ts, last_value,
       (count(*) OVER (PARTITION BY metric))::BIGINT AS series_count
FROM l
