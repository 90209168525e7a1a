-- Per person: accounts, states, orders, delivered orders, first/last delivered purchase, total paid.
WITH c AS (SELECT DISTINCT * FROM shop_customers),
o AS (SELECT *, coalesce(lower(order_status) = 'delivered', false) AS d FROM (SELECT DISTINCT * FROM shop_orders)),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id),
people AS (SELECT customer_unique_id, count(*) AS accounts, count(DISTINCT customer_state) AS states FROM c GROUP BY 1),
act AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.order_id) FILTER (WHERE o.d) AS delivered_orders,
           min(o.order_purchase_timestamp) FILTER (WHERE o.d) AS first_purchase,
           max(o.order_purchase_timestamp) FILTER (WHERE o.d) AS last_purchase,
           sum(paid.paid) FILTER (WHERE o.d) AS total_paid
    FROM o JOIN c ON o.customer_id = c.customer_id LEFT JOIN paid ON o.order_id = paid.order_id GROUP BY 1)
SELECT p.customer_unique_id, p.accounts, p.states, coalesce(a.orders, 0) AS orders,
       coalesce(a.delivered_orders, 0) AS delivered_orders, a.first_purchase, a.last_purchase,
       CAST(coalesce(a.total_paid, 0) AS DECIMAL(18,2)) AS total_paid
FROM people p LEFT JOIN act a ON p.customer_unique_id = a.customer_unique_id
