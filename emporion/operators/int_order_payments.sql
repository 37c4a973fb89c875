SELECT order_id, total_payment_value, CAST(payment_method_count AS BIGINT) AS payment_method_count, max_installments, primary_payment_type, is_split_payment FROM (SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment_value,
  COUNT(DISTINCT payment_sequential) AS payment_method_count, MAX(payment_installments) AS max_installments,
  (SELECT t FROM (SELECT payment_type AS t, COUNT(*) AS c FROM order_payments p2 WHERE p2.order_id = p.order_id AND p2.payment_type IS NOT NULL AND p2.payment_type <> 'not_defined' GROUP BY payment_type) ORDER BY c DESC, t ASC LIMIT 1) AS primary_payment_type,
  COUNT(DISTINCT payment_sequential) > 1 AS is_split_payment
FROM order_payments p WHERE payment_type IS NOT NULL AND payment_type <> 'not_defined' GROUP BY order_id)
