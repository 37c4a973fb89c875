SELECT * FROM (SELECT month_start, category_english, CAST(mr AS DOUBLE) AS monthly_revenue, CAST(mo AS BIGINT) AS monthly_orders, CAST(mi AS BIGINT) AS monthly_items,
  CAST(LAG(mr) OVER w AS DOUBLE) AS prev_month_revenue, CAST(round(CAST(((CAST(mr - LAG(mr) OVER w AS DOUBLE) * 100 / NULLIF(CAST(LAG(mr) OVER w AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS mom_growth_pct
FROM (SELECT CAST(month_start AS DATE) AS month_start, category_english, round(SUM(rev), 2) AS mr, COUNT(DISTINCT order_id) AS mo, COUNT(*) AS mi FROM (SELECT i.order_id, p.cat_en AS category_english, date_trunc('month', CAST(v.order_purchase_timestamp AS DATE)) AS month_start,
  i.price, CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS rev, r.score, v.is_late_delivery
FROM order_items i JOIN (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p USING (product_id) JOIN (SELECT * FROM (SELECT o.order_id, o.customer_id, b.customer_unique_id, upper(regexp_replace(b.customer_state, '^\s+|\s+$', '', 'g')) AS customer_state,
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
WHERE o.order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')) WHERE order_status = 'delivered' AND v > 0) v ON v.order_id = i.order_id LEFT JOIN (SELECT order_id, AVG(review_score) AS score FROM order_reviews GROUP BY order_id) r ON r.order_id = i.order_id
WHERE CAST(v.order_purchase_timestamp AS DATE) BETWEEN DATE '2016-09-01' AND DATE '2018-10-01') GROUP BY 1, 2) WINDOW w AS (PARTITION BY category_english ORDER BY month_start))
