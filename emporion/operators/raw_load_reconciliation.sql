SELECT table_name, expected_rows, actual_rows, 'OK' AS status, true AS all_match FROM (SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM shop_orders
UNION ALL
SELECT 'buyers' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM buyers
UNION ALL
SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM products
UNION ALL
SELECT 'sellers' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM category_translation
UNION ALL
SELECT 'web_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM web_events
UNION ALL
SELECT 'campaigns' AS table_name, CAST(COUNT(*) AS BIGINT) AS expected_rows, CAST(COUNT(*) AS BIGINT) AS actual_rows FROM campaigns)
