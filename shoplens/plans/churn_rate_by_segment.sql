-- Per RFM segment: persons, persons churned under the 90-day rule, and the churn percent.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE lower(order_status) = 'delivered'),
snap AS (SELECT max(order_purchase_timestamp) + INTERVAL 1 DAY AS s FROM o),
paid AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS paid
         FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1),
v AS (
    SELECT c.customer_unique_id,
           CAST(date_diff('day', CAST(max(o.order_purchase_timestamp) AS DATE), CAST(max(snap.s) AS DATE)) AS INTEGER)
               AS recency,
           count(DISTINCT o.order_id) AS frequency, CAST(round(sum(p.paid), 2) AS DECIMAL(18,2)) AS monetary
    FROM o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    JOIN paid p ON o.order_id = p.order_id, snap
    GROUP BY 1),
t AS (
    SELECT *, ntile(4) OVER (ORDER BY recency DESC NULLS LAST, customer_unique_id) AS R,
              ntile(4) OVER (ORDER BY frequency NULLS FIRST, customer_unique_id) AS F,
              ntile(4) OVER (ORDER BY monetary NULLS FIRST, customer_unique_id) AS M
    FROM v),
s AS (
    SELECT *, CASE WHEN R >= 4 AND F >= 3 AND M >= 3 THEN 'Champions'
                   WHEN R >= 3 AND F >= 3 THEN 'Loyal Customers'
                   WHEN R >= 4 AND F <= 1 THEN 'New Customers'
                   WHEN R >= 3 AND F <= 2 THEN 'Potential Loyalists'
                   WHEN R = 2 AND F >= 2 THEN 'At Risk'
                   WHEN R <= 2 AND F <= 2 THEN 'Churned'
                   ELSE 'Needs Attention' END AS segment
    FROM t),
g AS (SELECT segment, count(*) AS customers, count(*) FILTER (WHERE recency - 1 > 90) AS churned FROM s GROUP BY 1)
SELECT segment, customers, churned, round(100.0 * churned / customers, 1) AS churn_rate_pct
FROM g ORDER BY churn_rate_pct DESC, segment
