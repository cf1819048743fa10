-- One row per distinct event_id with its source columns.
SELECT DISTINCT event_id, customer_id, event_type, event_ts, metadata FROM web_events
