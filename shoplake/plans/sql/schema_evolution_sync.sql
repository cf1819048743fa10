-- After both batches: every customer with all columns; is_premium NULL for the first batch (ids below the median).
WITH m AS (SELECT median(customer_id) AS med FROM customers)
SELECT customer_id, first_name, last_name, email, country, age, signup_date,
       CASE WHEN customer_id < (SELECT med FROM m) THEN NULL ELSE is_premium END AS is_premium
FROM customers
