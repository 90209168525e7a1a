-- Per seller: delivered orders with a promised date holding one of its lines, late orders and percent, mean review.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL),
ol AS (SELECT order_id,
              date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) > 0
                  AS late
       FROM o),
sp AS (SELECT DISTINCT order_id, seller_id FROM shop_order_items),
r AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n FROM (SELECT DISTINCT * FROM shop_reviews) GROUP BY 1),
j AS (SELECT sp.seller_id, ol.late, r.s, r.n FROM sp JOIN ol ON sp.order_id = ol.order_id
      LEFT JOIN r ON ol.order_id = r.order_id)
SELECT j.seller_id, se.seller_state, count(*) AS delivered_orders, count(*) FILTER (WHERE j.late) AS late_orders,
       round(100.0 * count(*) FILTER (WHERE j.late) / count(*), 1) AS late_pct,
       round(sum(j.s) / nullif(sum(j.n), 0), 2) AS avg_review_score
FROM j LEFT JOIN shop_sellers se ON j.seller_id = se.seller_id
GROUP BY j.seller_id, se.seller_state
ORDER BY late_pct DESC, delivered_orders DESC, j.seller_id NULLS FIRST
