SELECT *, observed = 0 AS passed FROM (
SELECT 'order_reviews' AS table_name, 'range' AS check_name, 'review_score' AS column_name, CAST(COUNT(*) FILTER (WHERE review_score < 1 OR review_score > 5) AS BIGINT) AS observed FROM order_reviews
UNION ALL SELECT 'order_items', 'range', 'price', CAST(COUNT(*) FILTER (WHERE price < 0) AS BIGINT) FROM order_items
UNION ALL SELECT 'order_items', 'range', 'freight_value', CAST(COUNT(*) FILTER (WHERE freight_value < 0) AS BIGINT) FROM order_items
UNION ALL SELECT 'shop_orders', 'range', 'order_purchase_timestamp', CAST(COUNT(*) FILTER (WHERE year(TRY_CAST(order_purchase_timestamp AS TIMESTAMP)) < 2016 OR year(TRY_CAST(order_purchase_timestamp AS TIMESTAMP)) > 2019) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'campaigns', 'range', 'spend', CAST(COUNT(*) FILTER (WHERE spend <= 0) AS BIGINT) FROM campaigns
UNION ALL SELECT 'campaigns', 'range', 'revenue_attributed', CAST(COUNT(*) FILTER (WHERE revenue_attributed < 0) AS BIGINT) FROM campaigns)
