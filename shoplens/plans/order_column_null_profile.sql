-- Null count of every orders column.
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM o
UNION ALL
SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM o
UNION ALL
SELECT 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS null_count FROM o
UNION ALL
SELECT 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count FROM o
UNION ALL
SELECT 'order_approved_at' AS column_name, count(*) FILTER (WHERE order_approved_at IS NULL) AS null_count FROM o
UNION ALL
SELECT 'order_delivered_carrier_date' AS column_name, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_count FROM o
UNION ALL
SELECT 'order_delivered_customer_date' AS column_name, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_count FROM o
UNION ALL
SELECT 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count FROM o
