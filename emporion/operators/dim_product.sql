SELECT p.product_id AS product_key, p.cat_en AS category_english, p.cat_pt AS category_portuguese, p.product_photos_qty, p.product_weight_g,
  CAST(COALESCE(s.n, 0) AS BIGINT) AS times_ordered, COALESCE(CAST(s.ap AS DOUBLE), 0.0) AS avg_price
FROM (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p LEFT JOIN (SELECT product_id, COUNT(DISTINCT order_id) AS n, AVG(CAST(price AS DECIMAL(18,2))) AS ap FROM order_items GROUP BY product_id) s USING (product_id)
