-- Per state: mean calendar delivery days and mean review score over reviewed delivered orders.
SELECT c.customer_state,
       round(avg(date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE))), 1)
           AS avg_delivery_days,
       round(avg(r.review_score), 2) AS avg_review_score, count(DISTINCT o.order_id) AS total_orders
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT * FROM shop_reviews) r ON o.order_id = r.order_id
WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state ORDER BY avg_delivery_days DESC
