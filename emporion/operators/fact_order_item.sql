SELECT i.order_id || '-' || CAST(i.order_item_id AS VARCHAR) AS order_item_key, i.order_id, i.order_item_id, i.product_id, i.seller_id,
  i.price, i.freight_value, CAST(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS DOUBLE) AS item_total_value,
  p.cat_en AS category_english, p.cat_pt AS category_portuguese, p.product_weight_g, p.product_photos_qty
FROM order_items i LEFT JOIN (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p USING (product_id)
