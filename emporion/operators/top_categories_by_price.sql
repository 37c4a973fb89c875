SELECT category_english, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_price FROM (SELECT i.*, p.cat_en AS category_english FROM order_items i JOIN (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p USING (product_id)) GROUP BY 1 ORDER BY SUM(CAST(price AS DECIMAL(18,2))) DESC, 1 LIMIT 15
