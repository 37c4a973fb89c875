WITH c AS (SELECT category_english, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS rev FROM (SELECT i.*, p.cat_en AS category_english FROM order_items i JOIN (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p USING (product_id)) GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rev DESC, category_english) AS rn FROM c)
SELECT CAST(COUNT(*) AS BIGINT) AS category_count, arg_min(category_english, rn) AS top_category, CAST(arg_min(rev, rn) AS DOUBLE) AS top_category_revenue,
  CAST(SUM(CASE WHEN rn <= 3 THEN rev END) AS DOUBLE) * 100 / CAST(SUM(rev) AS DOUBLE) AS top_k_share_pct FROM r HAVING COUNT(*) > 0
