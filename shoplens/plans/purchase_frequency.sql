-- Persons by number of delivered orders.
WITH freq AS (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS order_count
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE lower(o.order_status) = 'delivered' GROUP BY c.customer_unique_id)
SELECT order_count, count(*) AS customers, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct_of_customers
FROM freq GROUP BY order_count ORDER BY order_count
