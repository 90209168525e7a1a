-- Six headline figures of the analysis.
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
rows_ AS (SELECT * FROM delivered WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
per_person AS (
    SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(DISTINCT order_id) AS frequency,
           CAST(coalesce(sum(payment_value), 0) AS DECIMAL(18,2)) AS monetary
    FROM rows_ GROUP BY customer_unique_id),
snap AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS snapshot FROM per_person),
valued AS (
    SELECT p.*, CAST(floor((epoch_us(s.snapshot) - epoch_us(p.last_purchase)) / 86400000000.0) AS INTEGER) AS recency, s.snapshot
    FROM per_person p CROSS JOIN snap s),
edges AS (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS e, count(*) AS n FROM valued),
ranked AS (
    SELECT v.*, e.n,
           CASE WHEN v.recency <= e.e[1] THEN 4 WHEN v.recency <= e.e[2] THEN 3 WHEN v.recency <= e.e[3] THEN 2 ELSE 1 END AS R,
           row_number() OVER (ORDER BY frequency, customer_unique_id) AS fr,
           row_number() OVER (ORDER BY monetary, customer_unique_id) AS mr
    FROM valued v CROSS JOIN edges e),
scored AS (
    SELECT *,
           CASE WHEN 4 * (fr - 1) <= n - 1 THEN 1 WHEN 4 * (fr - 1) <= 2 * (n - 1) THEN 2
                WHEN 4 * (fr - 1) <= 3 * (n - 1) THEN 3 ELSE 4 END AS F,
           CASE WHEN 4 * (mr - 1) <= n - 1 THEN 1 WHEN 4 * (mr - 1) <= 2 * (n - 1) THEN 2
                WHEN 4 * (mr - 1) <= 3 * (n - 1) THEN 3 ELSE 4 END AS M
    FROM ranked),
segmented AS (
    SELECT *,
           CASE WHEN R >= 4 AND F >= 3 AND M >= 3 THEN 'Champions'
                WHEN R >= 3 AND F >= 3 THEN 'Loyal Customers'
                WHEN R >= 4 AND F <= 1 THEN 'New Customers'
                WHEN R >= 3 AND F <= 2 THEN 'Potential Loyalists'
                WHEN R = 2 AND F >= 2 THEN 'At Risk'
                WHEN R <= 2 AND F <= 2 THEN 'Churned'
                ELSE 'Needs Attention' END AS segment
    FROM scored),
firsts AS (
    SELECT order_id, arg_min(payment_value, payment_sequential) AS v
    FROM (SELECT DISTINCT * FROM shop_payments) WHERE payment_value IS NOT NULL GROUP BY order_id)
SELECT 'total_revenue' AS metric, CAST(sum(payment_value) AS DOUBLE) AS value FROM delivered
UNION ALL SELECT 'avg_order_value', avg(CAST(v AS DOUBLE)) FROM firsts
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
UNION ALL SELECT 'avg_delivery_days', avg(delivery_days) FROM delivered WHERE delivery_days BETWEEN 0 AND 60
UNION ALL SELECT 'avg_review_score', avg(review_score) FROM delivered
UNION ALL SELECT 'churn_rate', avg(CAST(last_purchase < snapshot - INTERVAL 90 DAY AS INTEGER)) FROM segmented
UNION ALL SELECT 'champions', CAST(count(*) FILTER (WHERE segment = 'Champions') AS DOUBLE) FROM segmented
