SELECT COALESCE(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) > CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE), false) AS is_late_delivery, CAST(COUNT(*) AS BIGINT) AS orders, AVG(r.score) AS avg_review_score
FROM shop_orders o LEFT JOIN (SELECT order_id, AVG(review_score) AS score FROM order_reviews GROUP BY order_id) r USING (order_id) WHERE o.order_status = 'delivered' GROUP BY 1
