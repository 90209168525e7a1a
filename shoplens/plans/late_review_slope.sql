-- Least-squares review score per week late over late, scored rows.
WITH j AS (
    SELECT date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS late,
           r.review_score
    FROM (SELECT DISTINCT * FROM shop_orders) o JOIN (SELECT DISTINCT * FROM shop_reviews) r ON o.order_id = r.order_id
    WHERE lower(o.order_status) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
      AND o.order_estimated_delivery_date IS NOT NULL), rows_ AS (SELECT CAST(review_score AS DOUBLE) AS y, late / 7.0 AS x FROM j WHERE late > 0 AND review_score IS NOT NULL)
SELECT count(*) AS n_rows, regr_slope(y, x) AS slope_per_week, regr_intercept(y, x) AS intercept FROM rows_
