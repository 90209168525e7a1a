-- Per review score: rows, mean, min, max, median delivery days in [0, 60].
WITH master AS (
    SELECT o.*, c.customer_unique_id, c.customer_state, i.order_item_id, i.product_id,
           pr.product_category_name, pay.payment_sequential, pay.payment_value, r.review_score,
           strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
           CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER)
               AS delivery_days
    FROM (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) i ON o.order_id = i.order_id
    LEFT JOIN shop_products pr ON i.product_id = pr.product_id
    LEFT JOIN (SELECT DISTINCT * FROM shop_payments) pay ON o.order_id = pay.order_id
    LEFT JOIN (SELECT DISTINCT order_id, review_id, review_score FROM shop_reviews) r ON o.order_id = r.order_id),
delivered AS (SELECT * FROM master WHERE order_status = 'delivered'),
r AS (SELECT review_score, delivery_days FROM delivered WHERE delivery_days BETWEEN 0 AND 60 AND review_score BETWEEN 1 AND 5)
SELECT review_score, count(*) AS rows, avg(delivery_days) AS avg_delivery_days, min(delivery_days) AS min_days,
       max(delivery_days) AS max_days, quantile_cont(delivery_days, 0.5) AS median_days
FROM r GROUP BY 1 ORDER BY 1
