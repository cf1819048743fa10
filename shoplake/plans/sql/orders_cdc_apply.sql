-- The order table after applying the change log: highest change_id per order wins, deletes remove.
WITH ch AS (SELECT DISTINCT * FROM order_changes),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) AS rn FROM ch)
  WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount
FROM shop_orders o WHERE o.order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, customer_id, order_date, status, total_amount FROM last WHERE op <> 'd'
