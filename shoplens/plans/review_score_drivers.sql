-- Rank correlation of delivery, price, freight and order size with the review score of delivered orders.
WITH i AS (SELECT order_id, sum(price) AS price, sum(freight_value) AS freight, count(*) AS n FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1),
r AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT * FROM shop_reviews) WHERE review_score IS NOT NULL GROUP BY 1),
o AS (SELECT score, epoch_us(order_delivered_carrier_date) - epoch_us(order_purchase_timestamp) AS handling_time,
             epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS transit_time,
             epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS delivery_time,
             date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS days_late,
             CAST(price AS DOUBLE) AS price, CAST(freight AS DOUBLE) AS freight, n AS "lines"
      FROM (SELECT DISTINCT * FROM shop_orders) JOIN i USING (order_id) JOIN r USING (order_id)
      WHERE lower(order_status) = 'delivered' AND order_estimated_delivery_date IS NOT NULL),
v AS (SELECT score, unnest(['handling_time', 'transit_time', 'delivery_time', 'days_late', 'price', 'freight', 'lines']) AS driver,
             unnest([CAST(handling_time AS DOUBLE), transit_time, delivery_time, days_late, price, freight, "lines"]) AS x
      FROM o WHERE handling_time IS NOT NULL AND transit_time IS NOT NULL),
k AS (SELECT driver, rank() OVER (PARTITION BY driver ORDER BY x) + (count(*) OVER (PARTITION BY driver, x) - 1) / 2.0 AS a,
             rank() OVER (PARTITION BY driver ORDER BY score) + (count(*) OVER (PARTITION BY driver, score) - 1) / 2.0 AS b FROM v)
SELECT driver, count(*) AS orders, corr(a, b) AS rank_correlation FROM k GROUP BY 1 ORDER BY 1
