-- Rows as stored and columns of the six analysed exports.
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers) AS row_count, 5 AS column_count
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count, 8 AS column_count
UNION ALL
SELECT 'shop_order_items' AS table_name, (SELECT count(*) FROM shop_order_items) AS row_count, 7 AS column_count
UNION ALL
SELECT 'shop_products' AS table_name, (SELECT count(*) FROM shop_products) AS row_count, 9 AS column_count
UNION ALL
SELECT 'shop_reviews' AS table_name, (SELECT count(*) FROM shop_reviews) AS row_count, 7 AS column_count
UNION ALL
SELECT 'shop_payments' AS table_name, (SELECT count(*) FROM shop_payments) AS row_count, 5 AS column_count
