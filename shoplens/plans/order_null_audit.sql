-- Orders and missing status / purchase time / delivery time, exact repeats once.
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status IS NULL) AS null_status,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_purchase_date,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_delivery_date,
       round(100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / nullif(count(*), 0), 2)
           AS pct_missing_delivery
FROM (SELECT DISTINCT * FROM shop_orders)
