SELECT CAST(date_trunc('month', CAST(pts AS DATE)) AS DATE) AS month, CAST(SUM(v) AS DOUBLE) AS total_revenue FROM (SELECT o.*, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS pts FROM (SELECT o.*, COALESCE(ov.v, 0) AS v FROM shop_orders o LEFT JOIN (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p, SUM(CAST(freight_value AS DECIMAL(18,2))) AS f, arg_min(seller_id, order_item_id) AS first_seller FROM order_items GROUP BY order_id) ov USING (order_id)) o WHERE order_status = 'delivered') GROUP BY 1
