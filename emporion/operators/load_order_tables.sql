SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM shop_orders
UNION ALL
SELECT 'buyers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM buyers
UNION ALL
SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM category_translation
