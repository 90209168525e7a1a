-- Open orders past their promised date on the day of the latest export.
WITH u AS (SELECT * EXCLUDE (k, exported_at)
           FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS k FROM shop_order_updates) WHERE k = 1),
o AS (SELECT * FROM u UNION ALL SELECT DISTINCT * FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM u)),
d AS (SELECT CAST(max(exported_at) AS DATE) AS today FROM shop_order_updates)
SELECT order_id, customer_id, order_status, CAST(order_estimated_delivery_date AS DATE) AS promised_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), today) AS INTEGER) AS days_overdue
FROM o, d
WHERE coalesce(lower(order_status), '') NOT IN ('delivered', 'canceled', 'unavailable') AND CAST(order_estimated_delivery_date AS DATE) < today
ORDER BY order_id
