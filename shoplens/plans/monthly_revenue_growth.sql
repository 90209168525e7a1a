-- Monthly delivered revenue, previous month, month-over-month percent, running total.
WITH monthly AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
           CAST(round(sum(p.payment_value), 2) AS DECIMAL(18,2)) AS revenue
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_payments) p ON o.order_id = p.order_id
    WHERE lower(o.order_status) = 'delivered'
    GROUP BY 1)
SELECT order_month, revenue,
       lag(revenue) OVER w AS prev_month,
       round((revenue - lag(revenue) OVER w) * 100.0 / nullif(lag(revenue) OVER w, 0), 2) AS mom_growth_pct,
       CAST(round(sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING), 2) AS DECIMAL(18,2)) AS cumulative_revenue
FROM monthly
WINDOW w AS (ORDER BY order_month NULLS FIRST)
ORDER BY order_month NULLS FIRST
