-- Every product with line count, units sold and exact revenue; zeros when unsold.
WITH t AS (
  SELECT product_id, count(*) AS times_ordered, sum(quantity) AS units_sold,
         sum(quantity * unit_price) AS revenue
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.unit_price::DOUBLE AS unit_price, p.stock_qty,
       coalesce(t.times_ordered, 0)::BIGINT AS times_ordered,
       coalesce(t.units_sold, 0)::BIGINT AS units_sold,
       coalesce(t.revenue::DOUBLE, 0.0) AS revenue,
       TIMESTAMP '2024-07-01 00:00:00' AS event_timestamp
FROM products p LEFT JOIN t USING (product_id)
