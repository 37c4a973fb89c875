SELECT category_english, CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS total_orders, CAST(round(CAST((AVG(r.score)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_review_score
FROM (SELECT i.*, p.cat_en AS category_english FROM order_items i JOIN (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p USING (product_id)) i JOIN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered') o USING (order_id) JOIN (SELECT order_id, AVG(review_score) AS score FROM order_reviews GROUP BY order_id) r USING (order_id)
GROUP BY 1 HAVING COUNT(DISTINCT i.order_id) > 100 ORDER BY avg_review_score DESC, category_english LIMIT 20
