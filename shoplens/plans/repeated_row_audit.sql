-- Exact repeats and repeated first-column values per export.
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows,
       (SELECT count(DISTINCT order_id) FROM shop_orders) AS key_values,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
       (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows,
       (SELECT count(DISTINCT customer_id) FROM shop_customers) AS key_values,
       (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers) WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_order_items' AS table_name, (SELECT count(*) FROM shop_order_items) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS distinct_rows,
       (SELECT count(*) FROM shop_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS repeated_rows,
       (SELECT count(DISTINCT order_id) FROM shop_order_items) AS key_values,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_order_items) WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_products' AS table_name, (SELECT count(*) FROM shop_products) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows,
       (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows,
       (SELECT count(DISTINCT product_id) FROM shop_products) AS key_values,
       (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM shop_products) WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_payments' AS table_name, (SELECT count(*) FROM shop_payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS distinct_rows,
       (SELECT count(*) FROM shop_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS repeated_rows,
       (SELECT count(DISTINCT order_id) FROM shop_payments) AS key_values,
       (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_payments) WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_reviews' AS table_name, (SELECT count(*) FROM shop_reviews) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_reviews)) AS distinct_rows,
       (SELECT count(*) FROM shop_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_reviews)) AS repeated_rows,
       (SELECT count(DISTINCT review_id) FROM shop_reviews) AS key_values,
       (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM shop_reviews) WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_sellers' AS table_name, (SELECT count(*) FROM shop_sellers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS distinct_rows,
       (SELECT count(*) FROM shop_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS repeated_rows,
       (SELECT count(DISTINCT seller_id) FROM shop_sellers) AS key_values,
       (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM shop_sellers) WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
UNION ALL
SELECT 'shop_category_names' AS table_name, (SELECT count(*) FROM shop_category_names) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_category_names)) AS distinct_rows,
       (SELECT count(*) FROM shop_category_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_category_names)) AS repeated_rows,
       (SELECT count(DISTINCT product_category_name) FROM shop_category_names) AS key_values,
       (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM shop_category_names) WHERE product_category_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS keys_repeated
