-- Dates of the first and last purchase.
SELECT CAST(min(order_purchase_timestamp) AS DATE) AS first_date, CAST(max(order_purchase_timestamp) AS DATE) AS last_date
FROM shop_orders
