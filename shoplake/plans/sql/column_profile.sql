-- Exact profile of the eight model features over the training rows at 2024-07-01.
WITH c360 AS (
WITH o AS (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(total_amount) FILTER (WHERE status = 'completed')::DOUBLE, 0.0) AS lifetime_value,
         (sum(total_amount) FILTER (WHERE status = 'completed'))::DOUBLE
           / nullif(count(total_amount) FILTER (WHERE status = 'completed'), 0) AS avg_order_value,
         date_diff('day', max(order_date)::DATE, DATE '2024-07-01') AS days_since_last_order,
         (count(*) FILTER (WHERE status = 'returned'))::DOUBLE / count(*) AS return_rate
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (
  SELECT o.customer_id, count(*) FILTER (WHERE p.payment_status = 'captured') AS successful_payments
  FROM payments p JOIN shop_orders o ON p.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id),
t AS (SELECT customer_id, count(*) AS opened_tickets FROM support_tickets GROUP BY customer_id),
ev AS (SELECT DISTINCT event_id, customer_id, event_type FROM web_events),
b AS (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_30d,
         count(*) FILTER (WHERE event_type = 'checkout') AS checkout_events_30d
  FROM ev WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country, c.age, c.signup_date,
         c.is_premium,
         coalesce(o.total_orders, 0)::BIGINT AS total_orders,
         coalesce(o.lifetime_value, 0.0) AS lifetime_value,
         coalesce(o.avg_order_value, 0.0) AS avg_order_value,
         coalesce(o.days_since_last_order, 999)::INTEGER AS days_since_last_order,
         coalesce(o.return_rate, 0.0) AS return_rate,
         coalesce(p.successful_payments, 0)::BIGINT AS successful_payments,
         coalesce(t.opened_tickets, 0)::BIGINT AS support_tickets,
         coalesce(b.page_views_30d, 0)::BIGINT AS page_views_30d,
         coalesce(b.add_to_cart_30d, 0)::BIGINT AS add_to_cart_30d,
         coalesce(b.checkout_events_30d, 0)::BIGINT AS checkout_events_30d,
         CASE WHEN coalesce(b.add_to_cart_30d, 0) = 0 THEN 0.0
              ELSE b.checkout_events_30d::DOUBLE / b.add_to_cart_30d END AS checkout_rate
  FROM customers c LEFT JOIN o USING (customer_id) LEFT JOIN p USING (customer_id)
       LEFT JOIN t USING (customer_id) LEFT JOIN b USING (customer_id))
SELECT *, CASE WHEN days_since_last_order > 35 OR support_tickets >= 2 OR return_rate >= 0.30
               THEN 1 ELSE 0 END::INTEGER AS churn_label,
       TIMESTAMP '2024-07-01 00:00:00' AS event_timestamp
FROM j),
long AS (
  SELECT 0 AS pos, 'age' AS "column", age::DOUBLE AS v FROM c360
  UNION ALL SELECT 1 AS pos, 'total_orders' AS "column", total_orders::DOUBLE AS v FROM c360
  UNION ALL SELECT 2 AS pos, 'lifetime_value' AS "column", lifetime_value::DOUBLE AS v FROM c360
  UNION ALL SELECT 3 AS pos, 'avg_order_value' AS "column", avg_order_value::DOUBLE AS v FROM c360
  UNION ALL SELECT 4 AS pos, 'days_since_last_order' AS "column", days_since_last_order::DOUBLE AS v FROM c360
  UNION ALL SELECT 5 AS pos, 'page_views_30d' AS "column", page_views_30d::DOUBLE AS v FROM c360
  UNION ALL SELECT 6 AS pos, 'support_tickets' AS "column", support_tickets::DOUBLE AS v FROM c360
  UNION ALL SELECT 7 AS pos, 'return_rate' AS "column", return_rate::DOUBLE AS v FROM c360),
valid AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
freq AS (
  SELECT "column", v, count(*) AS c,
         row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, v) AS rn
  FROM valid GROUP BY "column", v),
agg AS (
  SELECT "column", count(*) AS n, count(DISTINCT v) AS d, min(v) AS mn,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
         max(v) AS mx, avg(v) AS mean, stddev_samp(v) AS sd
  FROM valid GROUP BY "column"),
total AS (SELECT count(*) AS rows FROM c360),
names AS (SELECT DISTINCT pos, "column" FROM long)
SELECT names."column", coalesce(agg.n, 0)::BIGINT AS count,
       (total.rows - coalesce(agg.n, 0))::BIGINT AS missing,
       (total.rows - coalesce(agg.n, 0))::DOUBLE / total.rows AS missing_share,
       coalesce(agg.d, 0)::BIGINT AS "distinct", freq.v AS mode, agg.mn AS min, agg.p25, agg.p50,
       agg.p75, agg.mx AS max, agg.mean, CASE WHEN agg.n >= 2 THEN agg.sd END AS std
FROM names CROSS JOIN total
LEFT JOIN agg ON agg."column" = names."column"
LEFT JOIN freq ON freq."column" = names."column" AND freq.rn = 1
ORDER BY names.pos
