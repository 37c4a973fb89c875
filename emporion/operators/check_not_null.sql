SELECT *, observed = 0 AS passed FROM (SELECT 'shop_orders' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS observed FROM shop_orders UNION ALL SELECT 'shop_orders' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS observed FROM shop_orders UNION ALL SELECT 'shop_orders' AS table_name, 'not_null' AS check_name, 'order_status' AS column_name, CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS observed FROM shop_orders UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS check_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS observed FROM order_items UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS check_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS observed FROM order_items UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS check_name, 'seller_id' AS column_name, CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS observed FROM order_items UNION ALL SELECT 'order_items' AS table_name, 'not_null' AS check_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS observed FROM order_items UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS check_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS observed FROM buyers UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS check_name, 'customer_unique_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS observed FROM buyers UNION ALL SELECT 'buyers' AS table_name, 'not_null' AS check_name, 'customer_state' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS observed FROM buyers UNION ALL SELECT 'web_events' AS table_name, 'not_null' AS check_name, 'visitorid' AS column_name, CAST(COUNT(*) FILTER (WHERE visitorid IS NULL) AS BIGINT) AS observed FROM web_events UNION ALL SELECT 'web_events' AS table_name, 'not_null' AS check_name, 'event' AS column_name, CAST(COUNT(*) FILTER (WHERE event IS NULL) AS BIGINT) AS observed FROM web_events UNION ALL SELECT 'web_events' AS table_name, 'not_null' AS check_name, 'itemid' AS column_name, CAST(COUNT(*) FILTER (WHERE itemid IS NULL) AS BIGINT) AS observed FROM web_events UNION ALL SELECT 'campaigns' AS table_name, 'not_null' AS check_name, 'campaign_month' AS column_name, CAST(COUNT(*) FILTER (WHERE campaign_month IS NULL) AS BIGINT) AS observed FROM campaigns UNION ALL SELECT 'campaigns' AS table_name, 'not_null' AS check_name, 'channel' AS column_name, CAST(COUNT(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS observed FROM campaigns UNION ALL SELECT 'campaigns' AS table_name, 'not_null' AS check_name, 'spend' AS column_name, CAST(COUNT(*) FILTER (WHERE spend IS NULL) AS BIGINT) AS observed FROM campaigns)
