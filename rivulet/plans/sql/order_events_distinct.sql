-- Distinct order events.
SELECT DISTINCT * FROM order_feed
