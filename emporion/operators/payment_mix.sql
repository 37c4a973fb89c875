SELECT payment_type, CAST(COUNT(*) AS BIGINT) AS payments, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(round(CAST((SUM(CAST(payment_value AS DECIMAL(18,2)))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS total_value,
  CAST(round(CAST(((CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) * 100 / NULLIF(CAST(SUM(SUM(CAST(payment_value AS DECIMAL(18,2)))) OVER () AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS value_share_pct, CAST(round(CAST(((CAST(SUM(payment_installments) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_installments
FROM order_payments WHERE payment_type IS NOT NULL AND payment_type <> 'not_defined' GROUP BY payment_type
