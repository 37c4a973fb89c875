SELECT order_id, order_item_id, product_id, seller_id, TRY_CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
  price, freight_value, CAST(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)) AS DOUBLE) AS item_total_value FROM order_items
