SELECT *, row_count >= at_least AS passed FROM (SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM shop_orders UNION ALL SELECT 'buyers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM buyers UNION ALL SELECT 'order_items' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM order_items UNION ALL SELECT 'order_payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM order_payments UNION ALL SELECT 'order_reviews' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM order_reviews UNION ALL SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM products UNION ALL SELECT 'sellers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM sellers UNION ALL SELECT 'geolocation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM geolocation UNION ALL SELECT 'category_translation' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM category_translation UNION ALL SELECT 'web_events' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM web_events UNION ALL SELECT 'campaigns' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS at_least, CAST(NULL AS BIGINT) AS exactly FROM campaigns)
