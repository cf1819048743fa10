-- Customers and mean lifetime value per country at 2024-07-01, rounded to cents.
WITH o AS (
  SELECT customer_id, sum(total_amount) FILTER (WHERE status = 'completed') AS spent
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (
  SELECT country, count(*) AS customers, CAST(sum(coalesce(spent, 0)) * 100 AS HUGEINT) AS cents
  FROM customers LEFT JOIN o USING (customer_id) GROUP BY country)
SELECT country, customers,
       sign(cents) * ((2 * abs(cents) + customers) // (2 * customers)) / 100 AS avg_ltv
FROM c ORDER BY avg_ltv DESC, country NULLS LAST
