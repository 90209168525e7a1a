-- Child rows whose key has no parent row, per link.
SELECT 'shop_orders.customer_id' AS child, 'shop_customers.customer_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.customer_id IS NULL) AS orphan_rows, count(DISTINCT ch.customer_id) FILTER (WHERE k.customer_id IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_orders) ch LEFT JOIN (SELECT DISTINCT customer_id FROM shop_customers) k ON ch.customer_id = k.customer_id
WHERE ch.customer_id IS NOT NULL
UNION ALL
SELECT 'shop_order_items.order_id' AS child, 'shop_orders.order_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.order_id IS NULL) AS orphan_rows, count(DISTINCT ch.order_id) FILTER (WHERE k.order_id IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_order_items) ch LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) k ON ch.order_id = k.order_id
WHERE ch.order_id IS NOT NULL
UNION ALL
SELECT 'shop_payments.order_id' AS child, 'shop_orders.order_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.order_id IS NULL) AS orphan_rows, count(DISTINCT ch.order_id) FILTER (WHERE k.order_id IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_payments) ch LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) k ON ch.order_id = k.order_id
WHERE ch.order_id IS NOT NULL
UNION ALL
SELECT 'shop_reviews.order_id' AS child, 'shop_orders.order_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.order_id IS NULL) AS orphan_rows, count(DISTINCT ch.order_id) FILTER (WHERE k.order_id IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_reviews) ch LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) k ON ch.order_id = k.order_id
WHERE ch.order_id IS NOT NULL
UNION ALL
SELECT 'shop_order_items.product_id' AS child, 'shop_products.product_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.product_id IS NULL) AS orphan_rows, count(DISTINCT ch.product_id) FILTER (WHERE k.product_id IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_order_items) ch LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) k ON ch.product_id = k.product_id
WHERE ch.product_id IS NOT NULL
UNION ALL
SELECT 'shop_order_items.seller_id' AS child, 'shop_sellers.seller_id' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.seller_id IS NULL) AS orphan_rows, count(DISTINCT ch.seller_id) FILTER (WHERE k.seller_id IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_order_items) ch LEFT JOIN (SELECT DISTINCT seller_id FROM shop_sellers) k ON ch.seller_id = k.seller_id
WHERE ch.seller_id IS NOT NULL
UNION ALL
SELECT 'shop_products.product_category_name' AS child, 'shop_category_names.product_category_name' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE k.product_category_name IS NULL) AS orphan_rows, count(DISTINCT ch.product_category_name) FILTER (WHERE k.product_category_name IS NULL) AS orphan_keys
FROM (SELECT DISTINCT * FROM shop_products) ch LEFT JOIN (SELECT DISTINCT product_category_name FROM shop_category_names) k ON ch.product_category_name = k.product_category_name
WHERE ch.product_category_name IS NOT NULL
