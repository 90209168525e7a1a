-- Final per-date delivered orders and revenue.
WITH o AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE lower(order_status) = 'delivered' AND order_purchase_timestamp IS NOT NULL),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id)
SELECT purchase_date, count(*) AS orders, CAST(coalesce(sum(paid.paid), 0) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN paid USING (order_id) GROUP BY 1 ORDER BY 1
