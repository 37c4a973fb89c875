SELECT order_id, customer_id, order_status,
  TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp, TRY_CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
  TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date, TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
  TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
  CAST(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) - CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS BIGINT) AS delivery_delay_days, COALESCE(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) > CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE), false) AS is_late_delivery
FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
