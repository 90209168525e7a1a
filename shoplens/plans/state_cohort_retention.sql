-- Cohort retention in months 0 to 6, split by the state of each person's first delivered purchase.
WITH act AS (
    SELECT c.customer_unique_id AS person, c.customer_state, o.order_id, o.order_purchase_timestamp AS ts,
           year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) AS m
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL),
first AS (
    SELECT person, customer_state, m AS cohort, strftime(ts, '%Y-%m') AS cohort_month
    FROM act QUALIFY row_number() OVER (PARTITION BY person ORDER BY ts, order_id) = 1),
n AS (
    SELECT first.customer_state, cohort_month, CAST(m - cohort AS INTEGER) AS period_number, count(DISTINCT act.person) AS customers
    FROM act JOIN first ON act.person = first.person WHERE m - cohort <= 6 GROUP BY ALL)
SELECT n.customer_state, n.cohort_month, n.period_number, n.customers, s.customers AS cohort_size,
       round(100.0 * n.customers / s.customers, 1) AS retention_pct
FROM n JOIN n s ON n.customer_state IS NOT DISTINCT FROM s.customer_state AND n.cohort_month = s.cohort_month AND s.period_number = 0
ORDER BY 1 NULLS FIRST, 2, 3
