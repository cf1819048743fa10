-- Sales per day and country of the orders as the whole change log leaves them.
WITH last AS (
  SELECT DISTINCT * FROM order_changes
  QUALIFY dense_rank() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1),
orders_now AS (
  SELECT customer_id, order_date, status, total_amount FROM shop_orders
  WHERE order_id NOT IN (SELECT order_id FROM last)
  UNION ALL
  SELECT customer_id, order_date, status, total_amount FROM last WHERE op <> 'd')
SELECT order_date::DATE AS order_day, country, count(*) AS orders,
       count(*) FILTER (WHERE status = 'returned') AS returned_orders,
       coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0)::DECIMAL(20,2) AS sales
FROM orders_now LEFT JOIN customers USING (customer_id)
GROUP BY ALL
