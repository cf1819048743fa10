-- Per job, target_up series known at 2024-07-15 and how many report 1 as their latest value.
WITH l AS (
  SELECT job, instance, arg_max(value, ts) AS last_value
  FROM metric_samples
  WHERE metric = 'target_up' AND value IS NOT NULL AND ts <= TIMESTAMP '2024-07-15 00:00:00'
  GROUP BY job, instance)
SELECT job, count(*)::BIGINT AS targets, count(*) FILTER (WHERE last_value = 1.0)::BIGINT AS up
FROM l GROUP BY job
