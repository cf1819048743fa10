-- Behaviour counts over the trailing 30 days before 2024-07-01; ticket events stay lifetime.
WITH e AS (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events),
w AS (
  SELECT customer_id, event_type,
         event_ts > TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 30 DAY
         AND event_ts <= TIMESTAMP '2024-07-01 00:00:00' AS inside
  FROM e WHERE customer_id IS NOT NULL)
SELECT customer_id,
       count(*) FILTER (WHERE inside AND event_type = 'page_view')::BIGINT   AS page_views_30d,
       count(*) FILTER (WHERE inside AND event_type = 'add_to_cart')::BIGINT AS add_to_cart_30d,
       count(*) FILTER (WHERE inside AND event_type = 'checkout')::BIGINT    AS checkout_events_30d,
       count(*) FILTER (WHERE event_type = 'support_ticket')::BIGINT         AS support_tickets,
       CASE WHEN count(*) FILTER (WHERE inside AND event_type = 'add_to_cart') = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE inside AND event_type = 'checkout'))::DOUBLE
                 / (count(*) FILTER (WHERE inside AND event_type = 'add_to_cart')) END AS checkout_rate,
       TIMESTAMP '2024-07-01 00:00:00' AS event_timestamp
FROM w GROUP BY customer_id
