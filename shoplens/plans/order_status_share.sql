-- Orders per status, letter case folded, with each status's share of all orders.
SELECT lower(order_status) AS order_status, count(*) AS order_count,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct_share
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY lower(order_status)
ORDER BY order_count DESC
