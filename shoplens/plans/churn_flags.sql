-- Per paying person: last purchase, orders, lifetime value, days since purchase, 90-day status.
WITH lo AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(DISTINCT o.order_id) AS total_orders,
           CAST(round(sum(p.payment_value), 2) AS DECIMAL(18,2)) AS lifetime_value
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    JOIN (SELECT DISTINCT * FROM shop_payments) p ON o.order_id = p.order_id
    WHERE lower(o.order_status) = 'delivered' GROUP BY 1),
snap AS (SELECT max(last_purchase) AS s FROM lo)
SELECT lo.*, CAST(date_diff('day', CAST(lo.last_purchase AS DATE), CAST(snap.s AS DATE)) AS INTEGER) AS days_since_purchase,
       CASE WHEN date_diff('day', CAST(lo.last_purchase AS DATE), CAST(snap.s AS DATE)) > 90 THEN 'Churned' ELSE 'Active' END
           AS churn_status
FROM lo, snap ORDER BY days_since_purchase DESC
