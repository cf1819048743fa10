-- Pearson correlation of every ordered pair of the eight model features at 2024-07-01.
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
FROM j)
SELECT 'age' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'age' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(age::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, age IS NOT NULL AND NOT isnan(age::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'total_orders' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(total_orders::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'lifetime_value' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(lifetime_value::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'avg_order_value' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(avg_order_value::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'days_since_last_order' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(days_since_last_order::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'page_views_30d' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(page_views_30d::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'support_tickets' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(support_tickets::DOUBLE, return_rate::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'age' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(age::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, age::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND age IS NOT NULL AND NOT isnan(age::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'total_orders' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(total_orders::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, total_orders::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND total_orders IS NOT NULL AND NOT isnan(total_orders::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'lifetime_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(lifetime_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, lifetime_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND lifetime_value IS NOT NULL AND NOT isnan(lifetime_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'avg_order_value' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(avg_order_value::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, avg_order_value::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND avg_order_value IS NOT NULL AND NOT isnan(avg_order_value::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'days_since_last_order' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(days_since_last_order::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, days_since_last_order::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND days_since_last_order IS NOT NULL AND NOT isnan(days_since_last_order::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'page_views_30d' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(page_views_30d::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, page_views_30d::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND page_views_30d IS NOT NULL AND NOT isnan(page_views_30d::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'support_tickets' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(support_tickets::DOUBLE) FILTER (WHERE ok) > 0
            THEN corr(return_rate::DOUBLE, support_tickets::DOUBLE) FILTER (WHERE ok) END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND support_tickets IS NOT NULL AND NOT isnan(support_tickets::DOUBLE) AS ok FROM c360)
UNION ALL
SELECT 'return_rate' AS col_a, 'return_rate' AS col_b,
       CASE WHEN count(*) FILTER (WHERE ok) >= 2
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
             AND stddev_samp(return_rate::DOUBLE) FILTER (WHERE ok) > 0
            THEN 1.0 END AS corr
FROM (SELECT *, return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AND return_rate IS NOT NULL AND NOT isnan(return_rate::DOUBLE) AS ok FROM c360)
