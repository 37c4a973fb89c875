SELECT CAST(date_trunc('month', CAST(TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE)) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS delivered_orders,
  CAST(round(CAST((SUM(epoch(TRY_CAST(order_approved_at AS TIMESTAMP)) - epoch(TRY_CAST(order_purchase_timestamp AS TIMESTAMP))) / (COUNT(TRY_CAST(order_approved_at AS TIMESTAMP)) * 3600.0)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_approval_hours,
  CAST(round(CAST((SUM(epoch(TRY_CAST(order_delivered_carrier_date AS TIMESTAMP)) - epoch(TRY_CAST(order_purchase_timestamp AS TIMESTAMP))) / (COUNT(TRY_CAST(order_delivered_carrier_date AS TIMESTAMP)) * 86400.0)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_days_to_carrier,
  CAST(round(CAST((SUM(epoch(TRY_CAST(order_delivered_customer_date AS TIMESTAMP)) - epoch(TRY_CAST(order_purchase_timestamp AS TIMESTAMP))) / (COUNT(TRY_CAST(order_delivered_customer_date AS TIMESTAMP)) * 86400.0)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_days_to_customer,
  CAST(round(CAST((AVG(CAST(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) - CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS BIGINT))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_delay_days, CAST(round(CAST(((CAST(COUNT(*) FILTER (WHERE COALESCE(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) > CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE), false)) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS late_delivery_pct
FROM shop_orders WHERE order_status = 'delivered' GROUP BY 1
