-- Per order with a delivery time: calendar and elapsed delivery days, days late.
SELECT order_id, order_status,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS calendar_days,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS elapsed_days,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late,
       date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) > 0 AS is_late
FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_delivered_customer_date IS NOT NULL
