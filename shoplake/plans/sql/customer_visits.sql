WITH once AS (
    SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
    SELECT *, event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE AS is_new
    FROM once WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, sum(coalesce(is_new, FALSE)::INT) OVER (
        PARTITION BY customer_id ORDER BY event_ts, event_id) AS visit FROM marked
)
SELECT customer_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'checkout') AS checkouts,
       CASE WHEN bool_or(coalesce(event_type = 'checkout', FALSE)) THEN 'checkout'
            WHEN bool_or(coalesce(event_type = 'add_to_cart', FALSE)) THEN 'cart'
            WHEN bool_or(coalesce(event_type = 'page_view', FALSE)) THEN 'page'
            ELSE 'none' END AS reached
FROM numbered GROUP BY customer_id, visit
