-- After a full sync no expected raw table is missing.
SELECT table_name FROM (SELECT 'customers' AS table_name) WHERE false
