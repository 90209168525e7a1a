-- 90-day churn per state, a person counted once per state.
WITH lo AS (
    SELECT c.customer_unique_id, c.customer_state, max(o.order_purchase_timestamp) AS last_purchase
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' GROUP BY 1, 2),
snap AS (SELECT max(last_purchase) AS s FROM lo),
flag AS (SELECT customer_state, date_diff('day', CAST(last_purchase AS DATE), CAST(s AS DATE)) > 90 AS churned FROM lo, snap)
SELECT customer_state, count(*) AS total_customers, count(*) FILTER (WHERE churned) AS churned,
       round(100.0 * count(*) FILTER (WHERE churned) / count(*), 1) AS churn_rate_pct
FROM flag GROUP BY customer_state ORDER BY churn_rate_pct DESC
