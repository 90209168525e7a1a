-- Long cohort table by first delivered purchase month.
WITH act AS (
    SELECT c.customer_unique_id, o.order_purchase_timestamp AS ts
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered'),
first AS (SELECT customer_unique_id, min(ts) AS f FROM act WHERE ts IS NOT NULL GROUP BY 1),
cd AS (
    SELECT strftime(first.f, '%Y-%m') AS cohort_month,
           CAST((year(act.ts) * 12 + month(act.ts)) - (year(first.f) * 12 + month(first.f)) AS INTEGER) AS period_number,
           count(DISTINCT act.customer_unique_id) AS customers
    FROM act JOIN first ON act.customer_unique_id = first.customer_unique_id GROUP BY 1, 2),
cs AS (SELECT cohort_month, customers AS cohort_size FROM cd WHERE period_number = 0)
SELECT cd.cohort_month, cd.period_number, cd.customers, cs.cohort_size,
       round(100.0 * cd.customers / cs.cohort_size, 1) AS retention_pct
FROM cd JOIN cs ON cd.cohort_month = cs.cohort_month ORDER BY 1, 2 NULLS FIRST
