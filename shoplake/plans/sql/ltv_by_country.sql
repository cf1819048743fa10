-- Customers and mean lifetime value per country at 2024-07-01.
WITH o AS (
  SELECT customer_id,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.country, count(*)::BIGINT AS customers, avg(coalesce(o.lifetime_value, 0.0)) AS avg_lifetime_value
FROM customers c LEFT JOIN o USING (customer_id)
GROUP BY c.country ORDER BY avg_lifetime_value DESC, country NULLS LAST
