-- 90-day churn rate at the start of every month over persons who had bought by then.
WITH b AS (
    SELECT DISTINCT c.customer_unique_id AS p, CAST(o.order_purchase_timestamp AS DATE) AS d
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL),
cuts AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(d)) + INTERVAL 1 MONTH,
                                       date_trunc('month', max(d)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS cut FROM b),
latest AS (SELECT cuts.cut, b.p, max(b.d) AS last_d FROM cuts JOIN b ON b.d < cuts.cut GROUP BY 1, 2)
SELECT strftime(cuts.cut, '%Y-%m') AS snapshot_month, count(latest.p) AS customers,
       count(latest.p) FILTER (WHERE date_diff('day', latest.last_d, CAST(cuts.cut - INTERVAL 1 DAY AS DATE)) > 90) AS churned,
       100.0 * count(latest.p) FILTER (WHERE date_diff('day', latest.last_d, CAST(cuts.cut - INTERVAL 1 DAY AS DATE)) > 90)
           / nullif(count(latest.p), 0) AS churn_rate_pct
FROM cuts LEFT JOIN latest ON cuts.cut = latest.cut GROUP BY cuts.cut ORDER BY 1
