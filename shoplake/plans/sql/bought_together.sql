-- For each product, the ten others most often in the same order.
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id
                                      ORDER BY orders_together DESC, other_product_id) AS rank,
       other_product_id, orders_together,
       orders_together / (SELECT count(*) FROM l WHERE l.product_id = p.product_id) AS share
FROM p QUALIFY rank <= 10
