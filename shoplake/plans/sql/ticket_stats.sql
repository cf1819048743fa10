-- Per customer, all support tickets.
SELECT customer_id, count(*)::BIGINT AS opened_tickets
FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
