-- Orders failing each date / status check.
WITH o AS (SELECT DISTINCT * FROM shop_orders), total AS (SELECT count(*) AS n FROM o),
checks(check_name, pos) AS (VALUES ('delivered_before_purchase', 0), ('delivered_without_date', 1),
    ('date_without_delivered', 2), ('approved_before_purchase', 3), ('null_purchase_time', 4)),
fails AS (
    SELECT 'delivered_before_purchase' AS check_name, order_id FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
    UNION ALL SELECT 'delivered_without_date', order_id FROM o WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NULL
    UNION ALL SELECT 'date_without_delivered', order_id FROM o
        WHERE order_delivered_customer_date IS NOT NULL AND NOT coalesce(lower(order_status) = 'delivered', false)
    UNION ALL SELECT 'approved_before_purchase', order_id FROM o WHERE order_approved_at < order_purchase_timestamp
    UNION ALL SELECT 'null_purchase_time', order_id FROM o WHERE order_purchase_timestamp IS NULL)
SELECT checks.check_name, count(DISTINCT fails.order_id) AS orders,
       100.0 * count(DISTINCT fails.order_id) / nullif(max(total.n), 0) AS pct_of_orders
FROM checks CROSS JOIN total LEFT JOIN fails ON checks.check_name = fails.check_name
GROUP BY checks.check_name, checks.pos ORDER BY checks.pos
