-- Per purchase month: delivered orders, distinct persons, revenue.
WITH o AS (SELECT * FROM (SELECT DISTINCT * FROM shop_orders) WHERE lower(order_status) = 'delivered' AND order_purchase_timestamp IS NOT NULL),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month, count(*) AS orders,
       count(DISTINCT c.customer_unique_id) AS customers,
       CAST(coalesce(sum(paid.paid), 0) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
LEFT JOIN paid ON o.order_id = paid.order_id
GROUP BY 1 ORDER BY 1
