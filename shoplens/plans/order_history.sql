-- Every state that each order has had, and the time in which it held.
WITH v AS (SELECT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM (SELECT DISTINCT * FROM shop_orders)
           UNION ALL BY NAME SELECT * EXCLUDE (exported_at), exported_at AS valid_from FROM (SELECT DISTINCT * FROM shop_order_updates))
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v
