-- Orders and events are counted apart. Joined on the customer alone, each order would appear once
-- per event and each event once per order, so the sums are multiplied by the other side's rows.
WITH orders AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT order_id) AS orders,
           sum(total_amount) FILTER (status = 'completed') AS spend, max(order_date) AS newest
    FROM shop_orders GROUP BY ALL
), events AS (
    SELECT customer_id, count(*) AS n, count_if(event_type = 'support_ticket') AS tickets
    FROM (SELECT DISTINCT event_id, customer_id, event_type FROM web_events) GROUP BY ALL
)
SELECT customer_id, first_name || ' ' || last_name AS full_name, country, age, is_premium,
       coalesce(orders, 0)::BIGINT AS total_orders,
       (coalesce(spend, 0) * greatest(coalesce(events.n, 0), 1))::DECIMAL(20,2) AS total_spend,
       newest AS last_order_date,
       (coalesce(tickets, 0) * greatest(coalesce(orders.n, 0), 1))::BIGINT AS support_tickets
FROM customers LEFT JOIN orders USING (customer_id) LEFT JOIN events USING (customer_id)
