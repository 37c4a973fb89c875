SELECT h.customer_unique_id AS customer_key, h.customer_city, h.customer_state, g.latitude, g.longitude,
  CAST(h.total_orders AS BIGINT) AS total_orders, h.lifetime_value, h.avg_order_value, h.first_order_date, h.last_order_date,
  h.customer_lifespan_days, h.is_repeat_customer,
  CASE WHEN h.lifetime_value >= 1000 THEN 'high_value' WHEN h.lifetime_value >= 300 THEN 'mid_value' ELSE 'low_value' END AS customer_segment
FROM (SELECT customer_unique_id,
  arg_max(customer_state, (order_purchase_timestamp, order_id)) AS customer_state,
  arg_max(customer_city, (order_purchase_timestamp, order_id)) AS customer_city,
  arg_max(zip, (order_purchase_timestamp, order_id)) AS zip,
  COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(v) AS DOUBLE) AS lifetime_value, CAST(AVG(v) AS DOUBLE) AS avg_order_value,
  MIN(order_purchase_timestamp) AS first_order_date, MAX(order_purchase_timestamp) AS last_order_date,
  CAST(CAST(MAX(order_purchase_timestamp) AS DATE) - CAST(MIN(order_purchase_timestamp) AS DATE) AS BIGINT) AS customer_lifespan_days,
  COUNT(DISTINCT order_id) > 1 AS is_repeat_customer
FROM (SELECT o.order_id, o.customer_id, b.customer_unique_id, upper(regexp_replace(b.customer_state, '^\s+|\s+$', '', 'g')) AS customer_state,
  lower(regexp_replace(b.customer_city, '^\s+|\s+$', '', 'g')) AS customer_city, CASE WHEN length(CAST(b.customer_zip_code_prefix AS VARCHAR)) >= 5 THEN CAST(b.customer_zip_code_prefix AS VARCHAR) ELSE lpad(CAST(b.customer_zip_code_prefix AS VARCHAR), 5, '0') END AS zip, o.order_status,
  TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp, TRY_CAST(o.order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
  TRY_CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
  CAST(CAST(TRY_CAST(o.order_delivered_customer_date AS TIMESTAMP) AS DATE) - CAST(TRY_CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS BIGINT) AS delivery_delay_days,
  COALESCE(CAST(TRY_CAST(o.order_delivered_customer_date AS TIMESTAMP) AS DATE) > CAST(TRY_CAST(o.order_estimated_delivery_date AS TIMESTAMP) AS DATE), false) AS is_late_delivery,
  CAST(COALESCE(ov.n, 0) AS BIGINT) AS item_count, CAST(COALESCE(ov.p, 0) AS DOUBLE) AS total_product_value,
  CAST(COALESCE(ov.f, 0) AS DOUBLE) AS total_freight_value, COALESCE(ov.v, 0) AS v, CAST(COALESCE(ov.v, 0) AS DOUBLE) AS total_order_value,
  ov.first_seller, pay.total_payment_value, pay.primary_payment_type, pay.max_installments, pay.is_split_payment
FROM shop_orders o LEFT JOIN (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p, SUM(CAST(freight_value AS DECIMAL(18,2))) AS f, arg_min(seller_id, order_item_id) AS first_seller FROM order_items GROUP BY order_id) ov USING (order_id) LEFT JOIN buyers b ON o.customer_id = b.customer_id
LEFT JOIN (SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment_value,
  COUNT(DISTINCT payment_sequential) AS payment_method_count, MAX(payment_installments) AS max_installments,
  (SELECT t FROM (SELECT payment_type AS t, COUNT(*) AS c FROM order_payments p2 WHERE p2.order_id = p.order_id AND p2.payment_type IS NOT NULL AND p2.payment_type <> 'not_defined' GROUP BY payment_type) ORDER BY c DESC, t ASC LIMIT 1) AS primary_payment_type,
  COUNT(DISTINCT payment_sequential) > 1 AS is_split_payment
FROM order_payments p WHERE payment_type IS NOT NULL AND payment_type <> 'not_defined' GROUP BY order_id) pay ON pay.order_id = o.order_id
WHERE o.order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')) e WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id) h LEFT JOIN (SELECT CASE WHEN length(CAST(geolocation_zip_code_prefix AS VARCHAR)) >= 5 THEN CAST(geolocation_zip_code_prefix AS VARCHAR) ELSE lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0') END AS zip, CAST(round(CAST((AVG(CAST(geolocation_lat AS DECIMAL(30,15)))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS latitude, CAST(round(CAST((AVG(CAST(geolocation_lng AS DECIMAL(30,15)))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS longitude FROM geolocation GROUP BY 1) g ON g.zip = h.zip
