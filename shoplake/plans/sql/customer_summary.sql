-- The analyst customer view, aggregated before joining (no fan-out).
WITH o AS (
  SELECT customer_id, count(DISTINCT order_id) AS total_orders,
         sum(total_amount) FILTER (WHERE status = 'completed') AS spend,
         max(order_date) AS last_order_date
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
ev AS (SELECT DISTINCT event_id, customer_id, event_type FROM web_events),
e AS (
  SELECT customer_id, count(*) FILTER (WHERE event_type = 'support_ticket') AS tickets
  FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.country, c.age,
       c.is_premium, coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.spend, 0)::DECIMAL(20,2) AS total_spend, o.last_order_date,
       coalesce(e.tickets, 0)::BIGINT AS support_tickets
FROM customers c LEFT JOIN o USING (customer_id) LEFT JOIN e USING (customer_id)
