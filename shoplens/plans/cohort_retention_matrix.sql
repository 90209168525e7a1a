-- Wide cohort shares for months 0..6 from delivered master rows.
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
act AS (SELECT customer_unique_id, order_purchase_timestamp AS ts FROM delivered
        WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
first AS (SELECT customer_unique_id, min(ts) AS f FROM act GROUP BY 1),
cd AS (
    SELECT strftime(first.f, '%Y-%m') AS cohort_month,
           (year(act.ts) * 12 + month(act.ts)) - (year(first.f) * 12 + month(first.f)) AS k,
           count(DISTINCT act.customer_unique_id) AS n
    FROM act JOIN first USING (customer_unique_id) GROUP BY 1, 2),
sized AS (SELECT *, max(n) FILTER (WHERE k = 0) OVER (PARTITION BY cohort_month) AS size FROM cd)
SELECT cohort_month,
       max(round_even(n / size, 3)) FILTER (WHERE k = 0) AS p0, max(round_even(n / size, 3)) FILTER (WHERE k = 1) AS p1,
       max(round_even(n / size, 3)) FILTER (WHERE k = 2) AS p2, max(round_even(n / size, 3)) FILTER (WHERE k = 3) AS p3,
       max(round_even(n / size, 3)) FILTER (WHERE k = 4) AS p4, max(round_even(n / size, 3)) FILTER (WHERE k = 5) AS p5,
       max(round_even(n / size, 3)) FILTER (WHERE k = 6) AS p6
FROM sized GROUP BY cohort_month ORDER BY cohort_month
