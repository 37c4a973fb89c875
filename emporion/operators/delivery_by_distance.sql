WITH place AS (
  SELECT geolocation_zip_code_prefix AS zip, round(CAST(AVG(CAST(geolocation_lat AS DECIMAL(30,15))) AS DECIMAL(38,12)), 6)::DOUBLE AS lat,
    round(CAST(AVG(CAST(geolocation_lng AS DECIMAL(30,15))) AS DECIMAL(38,12)), 6)::DOUBLE AS lng
  FROM geolocation GROUP BY 1),
line AS (
  SELECT i.freight_value, TRY_CAST(o.order_delivered_customer_date AS TIMESTAMP)::DATE AS delivered,
    TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP)::DATE AS bought, TRY_CAST(o.order_estimated_delivery_date AS TIMESTAMP)::DATE AS promised,
    2 * 6371 * asin(sqrt(pow(sin(radians(s.lat - b.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(b.lat)) * pow(sin(radians(s.lng - b.lng) / 2), 2))) AS km
  FROM order_items i JOIN shop_orders o USING (order_id)
  LEFT JOIN buyers c USING (customer_id) LEFT JOIN place b ON b.zip = c.customer_zip_code_prefix
  LEFT JOIN sellers v ON v.seller_id = i.seller_id LEFT JOIN place s ON s.zip = v.seller_zip_code_prefix
  WHERE o.order_status = 'delivered' AND TRY_CAST(o.order_delivered_customer_date AS TIMESTAMP) IS NOT NULL)
SELECT CAST(floor(km / 500) * 500 AS BIGINT) AS band_start_km, COUNT(*) AS order_lines, AVG(freight_value) AS avg_freight_value,
  AVG(delivered - bought) AS avg_delivery_days, 100.0 * COUNT(*) FILTER (delivered > promised) / COUNT(*) AS late_delivery_pct
FROM line GROUP BY 1
