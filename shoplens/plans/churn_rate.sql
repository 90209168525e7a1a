-- Overall 90-day churn.
WITH lo AS (
    SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' GROUP BY 1),
snap AS (SELECT max(last_purchase) AS s FROM lo),
flag AS (SELECT date_diff('day', CAST(last_purchase AS DATE), CAST(s AS DATE)) > 90 AS churned FROM lo, snap)
SELECT count(*) FILTER (WHERE churned) AS churned, count(*) AS total_customers,
       round(100.0 * count(*) FILTER (WHERE churned) / nullif(count(*), 0), 1) AS churn_rate_pct
FROM flag
