-- The landed change-log rows, repeats included.
SELECT * FROM order_changes
