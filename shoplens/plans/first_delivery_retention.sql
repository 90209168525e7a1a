-- Persons who buy again within 90 days of their first delivery, by how late it came.
WITH o AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS bought,
           o.order_delivered_customer_date AS came, o.order_estimated_delivery_date AS promised
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY bought, order_id) AS k FROM o)
      WHERE k = 1 AND came IS NOT NULL AND promised IS NOT NULL AND came <= (SELECT max(bought) FROM o) - INTERVAL 90 DAY),
r AS (SELECT f.*, date_diff('day', CAST(promised AS DATE), CAST(came AS DATE)) AS late,
             EXISTS (SELECT 1 FROM o WHERE o.person = f.person AND o.order_id <> f.order_id AND o.bought > f.came
                     AND o.bought <= f.came + INTERVAL 90 DAY) AS again
      FROM f)
SELECT CASE WHEN late <= 0 THEN 'On Time / Early' WHEN late <= 7 THEN '1–7 Days Late'
            WHEN late <= 14 THEN '8–14 Days Late' ELSE '15+ Days Late' END AS delivery_bucket,
       count(*) AS customers, count_if(again) AS returned, 100.0 * count_if(again) / count(*) AS return_pct
FROM r GROUP BY 1
