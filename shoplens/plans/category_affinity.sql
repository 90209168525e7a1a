-- Ordered pairs of categories that the same persons have bought.
WITH b AS (
    SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id JOIN shop_order_items i ON o.order_id = i.order_id
    JOIN shop_products p ON i.product_id = p.product_id
    WHERE lower(o.order_status) = 'delivered' AND p.product_category_name IS NOT NULL),
n AS (SELECT category, count(*) AS persons FROM b GROUP BY 1)
SELECT x.category AS category_a, y.category AS category_b, count(*) AS persons_both, any_value(na.persons) AS persons_a,
       count(*) / any_value(na.persons) AS confidence,
       count(*) / any_value(na.persons) / (any_value(nb.persons) / (SELECT count(DISTINCT person) FROM b)) AS lift
FROM b x JOIN b y ON x.person = y.person AND x.category <> y.category
JOIN n na ON na.category = x.category JOIN n nb ON nb.category = y.category
GROUP BY 1, 2
