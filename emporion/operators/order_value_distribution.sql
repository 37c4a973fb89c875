WITH v AS (SELECT CAST(v AS DOUBLE) AS v FROM (SELECT o.*, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS pts FROM (SELECT o.*, COALESCE(ov.v, 0) AS v FROM shop_orders o LEFT JOIN (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS v, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p, SUM(CAST(freight_value AS DECIMAL(18,2))) AS f, arg_min(seller_id, order_item_id) AS first_seller FROM order_items GROUP BY order_id) ov USING (order_id)) o WHERE order_status = 'delivered') WHERE v < 1000),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 50.0 AS w, MEDIAN(v) AS med, COUNT(*) AS n FROM v),
b AS (SELECT CASE WHEN s.w > 0 THEN LEAST(CAST(floor((v.v - s.lo) / s.w) AS BIGINT) + 1, 50) ELSE 1 END AS bin, COUNT(*) AS c FROM v, s GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * s.w AS bin_start, s.lo + g.bin * s.w AS bin_end, CAST(COALESCE(b.c, 0) AS BIGINT) AS order_count,
  CAST(s.med AS DOUBLE) AS median_order_value
FROM range(1, 51) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin WHERE s.n > 0
