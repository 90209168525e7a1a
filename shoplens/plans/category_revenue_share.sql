-- Every category's share of delivered revenue and the running share by rank.
WITH joined AS (
    SELECT pr.product_category_name, o.order_id, pay.payment_value
    FROM (SELECT DISTINCT * FROM shop_orders) o
    JOIN (SELECT DISTINCT * FROM shop_order_items) i ON o.order_id = i.order_id
    JOIN shop_products pr ON i.product_id = pr.product_id
    JOIN (SELECT DISTINCT * FROM shop_payments) pay ON o.order_id = pay.order_id
    WHERE lower(o.order_status) = 'delivered'),
cats AS (
    SELECT product_category_name, count(DISTINCT order_id) AS total_orders, sum(payment_value) AS revenue,
           avg(payment_value) AS avg_value
    FROM joined GROUP BY product_category_name)
SELECT product_category_name, CAST(revenue AS DECIMAL(18,2)) AS total_revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       100.0 * CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS pct_of_revenue,
       100.0 * CAST(sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cumulative_pct
FROM cats
