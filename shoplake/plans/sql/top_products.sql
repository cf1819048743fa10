-- The ten products with the highest revenue.
WITH t AS (
  SELECT product_id, count(*) AS times_ordered, sum(quantity) AS units_sold,
         sum(quantity * unit_price) AS revenue
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id),
pp AS (
  SELECT p.product_id, p.name, p.category, p.unit_price::DOUBLE AS unit_price, p.stock_qty,
         coalesce(t.times_ordered, 0)::BIGINT AS times_ordered,
         coalesce(t.units_sold, 0)::BIGINT AS units_sold,
         coalesce(t.revenue::DOUBLE, 0.0) AS revenue
  FROM products p LEFT JOIN t USING (product_id))
SELECT (row_number() OVER (ORDER BY revenue DESC, product_id))::INTEGER AS rank, *
FROM pp ORDER BY revenue DESC, product_id LIMIT 10
