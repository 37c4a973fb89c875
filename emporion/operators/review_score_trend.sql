SELECT CAST(date_trunc('month', CAST(TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE)) AS DATE) AS month, CAST(COUNT(r.score) AS BIGINT) AS reviewed_orders, AVG(r.score) AS avg_review_score
FROM shop_orders o LEFT JOIN (SELECT order_id, AVG(review_score) AS score FROM order_reviews GROUP BY order_id) r USING (order_id) WHERE o.order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
