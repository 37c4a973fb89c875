SELECT order_status, CAST(COUNT(*) AS BIGINT) AS orders, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') GROUP BY 1
