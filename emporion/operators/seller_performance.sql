WITH o AS (SELECT order_id, COALESCE(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) > CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE), false) AS late FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
po AS (SELECT i.seller_id, i.order_id, COUNT(*) AS lines, SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS v, bool_or(o.late) AS late, MAX(r.score) AS score
  FROM order_items i JOIN o USING (order_id) LEFT JOIN (SELECT order_id, AVG(review_score) AS score FROM order_reviews GROUP BY order_id) r USING (order_id) GROUP BY 1, 2)
SELECT po.seller_id, upper(regexp_replace(s.seller_state, '^\s+|\s+$', '', 'g')) AS seller_state, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(lines) AS BIGINT) AS items,
  CAST(round(CAST((SUM(v)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS revenue, CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS late_orders_pct, CAST(round(CAST((AVG(score)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_review_score
FROM po LEFT JOIN sellers s ON s.seller_id = po.seller_id GROUP BY po.seller_id, s.seller_state
