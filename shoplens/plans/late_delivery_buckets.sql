-- Reviewed delivered orders per lateness bucket.
WITH j AS (
    SELECT date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS late,
           r.review_score
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_reviews) r ON o.order_id = r.order_id
    WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL)
SELECT CASE WHEN late <= 0 THEN 'On Time / Early' WHEN late <= 7 THEN '1–7 Days Late'
            WHEN late <= 14 THEN '8–14 Days Late' ELSE '15+ Days Late' END AS delivery_bucket,
       count(*) AS orders, round(avg(review_score), 2) AS avg_review_score
FROM j GROUP BY 1 ORDER BY avg_review_score
