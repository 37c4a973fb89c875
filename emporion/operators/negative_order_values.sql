SELECT order_id, CAST(v AS DOUBLE) AS total_order_value FROM (SELECT o.*, COALESCE(ov.v, 0) AS v FROM shop_orders o LEFT JOIN (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p, SUM(CAST(freight_value AS DECIMAL(18,2))) AS f, arg_min(seller_id, order_item_id) AS first_seller FROM order_items GROUP BY order_id) ov USING (order_id)) WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND v < 0
