-- Mean of the first non-null payment of each delivered order.
WITH firsts AS (
    SELECT order_id, arg_min(payment_value, payment_sequential) AS v
    FROM (SELECT DISTINCT * FROM shop_payments) WHERE payment_value IS NOT NULL GROUP BY order_id)
SELECT count(*) AS orders, avg(CAST(v AS DOUBLE)) AS avg_first_payment
FROM firsts WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
