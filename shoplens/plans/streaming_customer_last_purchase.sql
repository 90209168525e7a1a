-- Final per-person latest delivered purchase and delivered orders.
SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(DISTINCT o.order_id) AS delivered_orders
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
WHERE lower(o.order_status) = 'delivered' GROUP BY 1
