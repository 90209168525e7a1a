-- Per review score, a 20-bin density histogram of delivery days over the score's own range.
WITH master AS (
    SELECT o.*, c.customer_unique_id, c.customer_state, i.order_item_id, i.product_id,
           pr.product_category_name, pay.payment_sequential, pay.payment_value, r.review_score,
           strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
           CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER)
               AS delivery_days
    FROM (SELECT DISTINCT * FROM shop_orders) o
    LEFT JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT DISTINCT * FROM shop_order_items) i ON o.order_id = i.order_id
    LEFT JOIN shop_products pr ON i.product_id = pr.product_id
    LEFT JOIN (SELECT DISTINCT * FROM shop_payments) pay ON o.order_id = pay.order_id
    LEFT JOIN (SELECT DISTINCT order_id, review_id, review_score FROM shop_reviews) r ON o.order_id = r.order_id),
delivered AS (SELECT * FROM master WHERE order_status = 'delivered'),
r AS (SELECT review_score, delivery_days AS x FROM delivered WHERE delivery_days BETWEEN 0 AND 60 AND review_score BETWEEN 1 AND 5),
s AS (SELECT review_score, count(*) AS rows_,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM r GROUP BY 1),
b AS (SELECT r.review_score, CAST(least(floor((r.x - s.lo) * 20 / (s.hi - s.lo)), 19) AS INTEGER) AS bin, count(*) AS n
      FROM r JOIN s USING (review_score) GROUP BY 1, 2),
g AS (SELECT s.*, CAST(unnest(range(0, 20)) AS INTEGER) AS bin FROM s)
SELECT g.review_score, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 20) AS "left",
       CASE WHEN g.bin = 19 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20) END AS "right",
       coalesce(b.n, 0) AS n,
       coalesce(b.n, 0) / (g.rows_ * ((CASE WHEN g.bin = 19 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20) END)
                                      - (g.lo + g.bin * ((g.hi - g.lo) / 20)))) AS density
FROM g LEFT JOIN b ON g.review_score = b.review_score AND g.bin = b.bin ORDER BY 1, 2
