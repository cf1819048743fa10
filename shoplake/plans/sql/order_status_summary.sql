-- Order count and exact total per status.
SELECT status, count(*)::BIGINT AS order_count, sum(total_amount)::DECIMAL(20,2) AS total_amount
FROM shop_orders GROUP BY status
