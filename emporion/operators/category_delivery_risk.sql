SELECT category_english, total_orders, late_orders, rate AS late_delivery_rate_pct, avg_delay_days, avg_weight_g, total_revenue_brl,
  CAST(RANK() OVER (ORDER BY rate DESC) AS INTEGER) AS late_rate_rank,
  CASE WHEN rate > 20 THEN 'Critical' WHEN rate > 10 THEN 'Elevated' ELSE 'Normal' END AS delivery_risk_tier
FROM (SELECT p.cat_en AS category_english, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
    CAST(COUNT(DISTINCT CASE WHEN o.late THEN o.order_id END) AS BIGINT) AS late_orders,
    CAST(round(CAST(((CAST(COUNT(DISTINCT CASE WHEN o.late THEN o.order_id END) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(DISTINCT o.order_id) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS rate,
    CAST(round(CAST((AVG(CASE WHEN o.late THEN o.delay END)) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_delay_days, CAST(round(CAST((AVG(p.product_weight_g)) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_weight_g,
    CAST(round(CAST((SUM(CAST(i.price AS DECIMAL(18,2)))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS total_revenue_brl
  FROM order_items i JOIN (SELECT p.product_id, COALESCE(p.product_category_name, 'uncategorized') AS cat_pt, COALESCE(t.product_category_name_english, 'uncategorized') AS cat_en, p.product_weight_g, p.product_photos_qty FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name) p USING (product_id)
  JOIN (SELECT order_id, COALESCE(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) > CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE), false) AS late, CAST(CAST(TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) - CAST(TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS BIGINT) AS delay FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')) o ON o.order_id = i.order_id
  GROUP BY 1 HAVING COUNT(DISTINCT o.order_id) >= 50)
ORDER BY late_rate_rank, category_english LIMIT 20
