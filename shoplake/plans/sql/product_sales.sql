-- The source database's product view: NULL sums for unsold products, exact decimal revenue.
WITH t AS (
  SELECT product_id, count(*) AS times_ordered, sum(quantity) AS units_sold,
         sum(quantity * unit_price) AS revenue
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.name, p.category,
       coalesce(t.times_ordered, 0)::BIGINT AS times_ordered,
       t.units_sold::BIGINT AS units_sold,
       t.revenue::DECIMAL(31,2) AS revenue
FROM products p LEFT JOIN t USING (product_id)
