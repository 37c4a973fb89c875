SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_status IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_status) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_purchase_timestamp) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_approved_at) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_delivered_carrier_date) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_delivered_customer_date) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_estimated_delivery_date) AS BIGINT) AS distinct_count FROM shop_orders
UNION ALL
SELECT 'buyers' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_unique_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE customer_unique_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT customer_unique_id) AS BIGINT) AS distinct_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT customer_zip_code_prefix) AS BIGINT) AS distinct_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE customer_city IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT customer_city) AS BIGINT) AS distinct_count FROM buyers
UNION ALL
SELECT 'buyers' AS table_name, 'customer_state' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE customer_state IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT customer_state) AS BIGINT) AS distinct_count FROM buyers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_item_id) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT seller_id) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE shipping_limit_date IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT shipping_limit_date) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE price IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT price) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE freight_value IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT freight_value) AS BIGINT) AS distinct_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE payment_sequential IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT payment_sequential) AS BIGINT) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE payment_type IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT payment_type) AS BIGINT) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE payment_installments IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT payment_installments) AS BIGINT) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE payment_value IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT payment_value) AS BIGINT) AS distinct_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE review_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT review_id) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE review_score IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT review_score) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE review_comment_title IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE review_comment_title IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT review_comment_title) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE review_comment_message IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE review_comment_message IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT review_comment_message) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE review_creation_date IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT review_creation_date) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE review_answer_timestamp IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT review_answer_timestamp) AS BIGINT) AS distinct_count FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_category_name IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_category_name) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_name_lenght IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_name_lenght IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_name_lenght) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_description_lenght IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_description_lenght IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_description_lenght) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_photos_qty IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_photos_qty IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_photos_qty) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_weight_g IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_weight_g IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_weight_g) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_length_cm IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_length_cm IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_length_cm) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_height_cm IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_height_cm IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_height_cm) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_width_cm IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_width_cm IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_width_cm) AS BIGINT) AS distinct_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE seller_id IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT seller_id) AS BIGINT) AS distinct_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT seller_zip_code_prefix) AS BIGINT) AS distinct_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE seller_city IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE seller_city IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT seller_city) AS BIGINT) AS distinct_count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE seller_state IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT seller_state) AS BIGINT) AS distinct_count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE geolocation_lat IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT geolocation_lat) AS BIGINT) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE geolocation_lng IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT geolocation_lng) AS BIGINT) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE geolocation_city IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE geolocation_city IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT geolocation_city) AS BIGINT) AS distinct_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE geolocation_state IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE geolocation_state IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT geolocation_state) AS BIGINT) AS distinct_count FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_category_name IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_category_name) AS BIGINT) AS distinct_count FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE product_category_name_english IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT product_category_name_english) AS BIGINT) AS distinct_count FROM category_translation
UNION ALL
SELECT 'web_events' AS table_name, 'timestamp' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE timestamp IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT timestamp) AS BIGINT) AS distinct_count FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'visitorid' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE visitorid IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE visitorid IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT visitorid) AS BIGINT) AS distinct_count FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'event' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE event IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE event IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT event) AS BIGINT) AS distinct_count FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'itemid' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE itemid IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE itemid IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT itemid) AS BIGINT) AS distinct_count FROM web_events
UNION ALL
SELECT 'web_events' AS table_name, 'transactionid' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE transactionid IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE transactionid IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT transactionid) AS BIGINT) AS distinct_count FROM web_events
UNION ALL
SELECT 'campaigns' AS table_name, 'campaign_month' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE campaign_month IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE campaign_month IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT campaign_month) AS BIGINT) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'channel' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE channel IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT channel) AS BIGINT) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'spend' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE spend IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE spend IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT spend) AS BIGINT) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'impressions' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE impressions IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE impressions IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT impressions) AS BIGINT) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'clicks' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE clicks IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE clicks IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT clicks) AS BIGINT) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'conversions' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE conversions IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE conversions IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT conversions) AS BIGINT) AS distinct_count FROM campaigns
UNION ALL
SELECT 'campaigns' AS table_name, 'revenue_attributed' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE revenue_attributed IS NULL) AS BIGINT) AS null_count, COALESCE(CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE revenue_attributed IS NULL) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS null_pct, CAST(COUNT(DISTINCT revenue_attributed) AS BIGINT) AS distinct_count FROM campaigns
