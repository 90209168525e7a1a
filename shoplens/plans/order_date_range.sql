-- Earliest and latest purchase time and the calendar days between them.
SELECT min(order_purchase_timestamp) AS earliest_order, max(order_purchase_timestamp) AS latest_order,
       CAST(date_diff('day', CAST(min(order_purchase_timestamp) AS DATE), CAST(max(order_purchase_timestamp) AS DATE)) AS INTEGER)
           AS days_covered
FROM shop_orders
