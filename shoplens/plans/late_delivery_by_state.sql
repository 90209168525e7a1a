-- Per state: delivered orders with a promised date, late orders and percent, mean review of late and on-time orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL),
oc AS (
    SELECT o.order_id, c.customer_state,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) > 0
               AS late
    FROM o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id),
r AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n FROM (SELECT DISTINCT * FROM shop_reviews) GROUP BY 1)
SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       round(100.0 * count(*) FILTER (WHERE late) / count(*), 1) AS late_pct,
       round(sum(r.s) FILTER (WHERE late) / nullif(sum(r.n) FILTER (WHERE late), 0), 2) AS avg_review_late,
       round(sum(r.s) FILTER (WHERE NOT late) / nullif(sum(r.n) FILTER (WHERE NOT late), 0), 2) AS avg_review_on_time
FROM oc LEFT JOIN r ON oc.order_id = r.order_id
GROUP BY customer_state ORDER BY late_pct DESC, customer_state NULLS FIRST
