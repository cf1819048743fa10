-- The newest web event of each customer.
SELECT customer_id, event_id, event_type, event_ts, metadata
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY event_ts DESC NULLS LAST, event_id DESC) AS rn
      FROM web_events WHERE customer_id IS NOT NULL)
WHERE rn = 1
