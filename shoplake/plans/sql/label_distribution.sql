-- Rows per churn class at 2024-07-01.
WITH o AS (
  SELECT customer_id, date_diff('day', max(order_date)::DATE, DATE '2024-07-01') AS days,
         (count(*) FILTER (WHERE status = 'returned'))::DOUBLE / count(*) AS rate
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT customer_id, count(*) AS n FROM support_tickets GROUP BY customer_id),
l AS (
  SELECT CASE WHEN coalesce(o.days, 999) > 35 OR coalesce(t.n, 0) >= 2 OR coalesce(o.rate, 0.0) >= 0.30
              THEN 1 ELSE 0 END::INTEGER AS churn_label
  FROM customers c LEFT JOIN o USING (customer_id) LEFT JOIN t USING (customer_id))
SELECT churn_label, count(*)::BIGINT AS count FROM l GROUP BY churn_label
