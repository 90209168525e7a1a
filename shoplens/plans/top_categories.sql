-- Top ten categories by delivered revenue over the line x payment join.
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
SELECT product_category_name, total_orders, CAST(round(revenue, 2) AS DECIMAL(18,2)) AS total_revenue,
       round(avg_value, 2) AS avg_order_value,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM cats ORDER BY revenue DESC NULLS LAST, product_category_name NULLS FIRST LIMIT 10
