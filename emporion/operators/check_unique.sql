SELECT *, observed = 0 AS passed FROM (SELECT 'shop_orders' AS table_name, 'unique' AS check_name, 'order_id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'buyers' AS table_name, 'unique' AS check_name, 'customer_id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'products' AS table_name, 'unique' AS check_name, 'product_id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'sellers' AS table_name, 'unique' AS check_name, 'seller_id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'order_reviews' AS table_name, 'unique' AS check_name, 'review_id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT review_id FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'category_translation' AS table_name, 'unique' AS check_name, 'product_category_name' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'order_items' AS table_name, 'unique' AS check_name, 'order_id,order_item_id' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING COUNT(*) > 1)) AS BIGINT) AS observed UNION ALL SELECT 'order_payments' AS table_name, 'unique' AS check_name, 'order_id,payment_sequential' AS column_name, CAST((SELECT COUNT(*) FROM (SELECT order_id, payment_sequential FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING COUNT(*) > 1)) AS BIGINT) AS observed)
