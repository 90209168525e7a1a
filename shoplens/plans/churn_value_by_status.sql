-- Persons, orders and lifetime value of churned versus active paying persons.
WITH lo AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(DISTINCT o.order_id) AS total_orders,
           CAST(round(sum(p.payment_value), 2) AS DECIMAL(18,2)) AS lifetime_value
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    JOIN (SELECT DISTINCT * FROM shop_payments) p ON o.order_id = p.order_id
    WHERE lower(o.order_status) = 'delivered' GROUP BY 1),
snap AS (SELECT max(last_purchase) AS s FROM lo),
flags AS (SELECT lo.*, CASE WHEN date_diff('day', CAST(last_purchase AS DATE), CAST(s AS DATE)) > 90 THEN 'Churned' ELSE 'Active' END AS churn_status FROM lo, snap)
SELECT churn_status, count(*) AS customers, sum(total_orders) AS orders, CAST(sum(lifetime_value) AS DECIMAL(18,2)) AS lifetime_value,
       avg(CAST(lifetime_value AS DOUBLE)) AS avg_lifetime_value,
       100.0 * CAST(sum(lifetime_value) AS DOUBLE) / CAST(sum(sum(lifetime_value)) OVER () AS DOUBLE) AS pct_of_value
FROM flags GROUP BY churn_status
