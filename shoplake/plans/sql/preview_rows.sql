-- The five customers with the smallest ids.
SELECT (row_number() OVER (ORDER BY customer_id))::INTEGER AS rank, *
FROM customers ORDER BY customer_id LIMIT 5
