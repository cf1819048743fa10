-- Behaviour features at two dates: 30-day counts of the events before each, tickets of all time.
WITH e AS (SELECT DISTINCT event_id, customer_id, event_type, event_ts FROM web_events),
w AS (
  SELECT customer_id, d, event_type, event_ts > d - INTERVAL 30 DAY AS inside
  FROM e JOIN (VALUES (TIMESTAMP '2024-05-22'), (TIMESTAMP '2024-07-01')) AS dates(d)
    ON event_ts <= d
  WHERE customer_id IS NOT NULL),
c AS (
  SELECT customer_id, d AS event_timestamp,
         count(*) FILTER (WHERE inside AND event_type = 'page_view')   AS page_views_30d,
         count(*) FILTER (WHERE inside AND event_type = 'add_to_cart') AS add_to_cart_30d,
         count(*) FILTER (WHERE inside AND event_type = 'checkout')    AS checkout_events_30d,
         count(*) FILTER (WHERE event_type = 'support_ticket')         AS support_tickets
  FROM w GROUP BY customer_id, d)
SELECT *, CASE WHEN add_to_cart_30d = 0 THEN 0.0
               ELSE checkout_events_30d::DOUBLE / add_to_cart_30d END AS checkout_rate
FROM c
