-- Monthly delivered orders and revenue before and after the nightly updates.
WITH o0 AS (SELECT DISTINCT * FROM shop_orders), p0 AS (SELECT DISTINCT * FROM shop_payments),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) AS k FROM shop_order_updates) WHERE k = 1),
o1 AS (SELECT order_id, order_status, order_purchase_timestamp FROM u
       UNION ALL SELECT order_id, order_status, order_purchase_timestamp FROM o0 WHERE order_id NOT IN (SELECT order_id FROM u)),
pu AS (SELECT DISTINCT order_id, payment_sequential, payment_value FROM shop_payment_updates),
p1 AS (SELECT * FROM pu
       UNION ALL SELECT order_id, payment_sequential, payment_value FROM p0
       WHERE NOT EXISTS (SELECT 1 FROM pu WHERE pu.order_id = p0.order_id AND pu.payment_sequential = p0.payment_sequential)),
b AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS m, count(*) AS n,
             sum((SELECT sum(payment_value) FROM p0 WHERE p0.order_id = o0.order_id)) AS v
      FROM o0 WHERE lower(order_status) = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1),
a AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS m, count(*) AS n,
             sum((SELECT sum(payment_value) FROM p1 WHERE p1.order_id = o1.order_id)) AS v
      FROM o1 WHERE lower(order_status) = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT coalesce(b.m, a.m) AS order_month, CAST(coalesce(b.n, 0) AS BIGINT) AS orders_before, CAST(coalesce(a.n, 0) AS BIGINT) AS orders_after,
       CAST(coalesce(b.v, 0) AS DECIMAL(18,2)) AS revenue_before, CAST(coalesce(a.v, 0) AS DECIMAL(18,2)) AS revenue_after
FROM b FULL JOIN a ON a.m = b.m ORDER BY 1
