-- Calendar days between each person's consecutive delivered purchases, counted per gap bucket.
WITH o AS (SELECT DISTINCT * FROM shop_orders
           WHERE lower(order_status) = 'delivered' AND order_purchase_timestamp IS NOT NULL),
b AS (SELECT c.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp AS ts
      FROM o JOIN (SELECT DISTINCT * FROM shop_customers) c ON o.customer_id = c.customer_id),
g AS (SELECT date_diff('day', CAST(lag(ts) OVER (PARTITION BY p ORDER BY ts, order_id) AS DATE), CAST(ts AS DATE)) AS d
      FROM b),
bk AS (SELECT * FROM (VALUES (0, 'same day', 0, 0), (1, '1-7 days', 1, 7), (2, '8-30 days', 8, 30),
                             (3, '31-60 days', 31, 60), (4, '61-90 days', 61, 90), (5, '91-180 days', 91, 180),
                             (6, '181-365 days', 181, 365), (7, '366+ days', 366, NULL))
              AS v(bucket, gap_bucket, min_days, max_days)),
c AS (SELECT bk.bucket, bk.gap_bucket, bk.min_days, bk.max_days, count(g.d) AS intervals
      FROM bk LEFT JOIN g ON g.d >= bk.min_days AND (bk.max_days IS NULL OR g.d <= bk.max_days)
      GROUP BY ALL)
SELECT gap_bucket, min_days, max_days, intervals,
       round(100.0 * intervals / nullif(sum(intervals) OVER (), 0), 2) AS pct_of_intervals,
       round(100.0 * sum(intervals) OVER (ORDER BY bucket) / nullif(sum(intervals) OVER (), 0), 2) AS cumulative_pct
FROM c ORDER BY bucket
