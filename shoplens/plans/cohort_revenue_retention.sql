-- Revenue and active persons of each first-purchase cohort in months 0 to 6.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE lower(order_status) = 'delivered' AND order_purchase_timestamp IS NOT NULL),
paid AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS paid
         FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1),
act AS (
    SELECT c.customer_unique_id, year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS m, p.paid
    FROM o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    LEFT JOIN paid p ON o.order_id = p.order_id),
first AS (SELECT customer_unique_id, min(m) AS f FROM act GROUP BY 1),
cells AS (
    SELECT first.f, act.m - first.f AS period_number, count(DISTINCT act.customer_unique_id) AS customers,
           CAST(coalesce(sum(act.paid), 0) AS DECIMAL(18,2)) AS revenue
    FROM act JOIN first ON act.customer_unique_id = first.customer_unique_id
    WHERE act.m - first.f < 7 GROUP BY 1, 2)
SELECT printf('%04d-%02d', CAST(floor((f - 1) / 12) AS INTEGER), CAST(f - floor((f - 1) / 12) * 12 AS INTEGER))
           AS cohort_month,
       CAST(period_number AS INTEGER) AS period_number, customers, revenue,
       round(100.0 * revenue / nullif(max(CASE WHEN period_number = 0 THEN revenue END) OVER (PARTITION BY f), 0), 1)
           AS revenue_pct
FROM cells ORDER BY 1, 2
