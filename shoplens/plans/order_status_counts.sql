-- Frequency of each exact non-null status value.
SELECT order_status, count(*) AS order_count FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY order_count DESC
