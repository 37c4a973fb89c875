SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS product_category_name_pt,
  COALESCE(t.product_category_name_english, 'uncategorized') AS product_category_name_en,
  p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
  p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
