WITH known AS (
    SELECT *, ts::DATE AS day, lag(value) OVER (PARTITION BY metric, job, instance ORDER BY ts) AS prev
    FROM metric_samples WHERE isfinite(value)
), rises AS (
    SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN value >= prev THEN value - prev ELSE value END AS rise
    FROM known
    WHERE metric IN ('scorer_requests_total', 'scorer_errors_total', 'scorer_latency_seconds', 'target_up')
), days AS (
    SELECT job, day,
           coalesce(sum(rise) FILTER (metric = 'scorer_requests_total'), 0.0) AS requests,
           coalesce(sum(rise) FILTER (metric = 'scorer_errors_total'), 0.0) AS errors,
           quantile_cont(value, 0.5) FILTER (metric = 'scorer_latency_seconds') AS latency_p50,
           quantile_cont(value, 0.95) FILTER (metric = 'scorer_latency_seconds') AS latency_p95,
           avg((value = 1)::INT) FILTER (metric = 'target_up') AS up_share
    FROM rises GROUP BY job, day
)
SELECT job, day, requests, errors,
       CASE WHEN requests = 0 THEN NULL ELSE errors / requests END AS error_share,
       latency_p50, latency_p95, up_share
FROM days
