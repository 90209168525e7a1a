-- Per payment type: delivered orders, revenue, mean payment, mean instalments.
SELECT p.payment_type, count(DISTINCT o.order_id) AS orders,
       CAST(round(sum(p.payment_value), 2) AS DECIMAL(18,2)) AS total_revenue,
       round(avg(p.payment_value), 2) AS avg_order_value,
       round(avg(p.payment_installments), 1) AS avg_installments
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_payments) p ON o.order_id = p.order_id
WHERE lower(o.order_status) = 'delivered'
GROUP BY p.payment_type ORDER BY total_revenue DESC
