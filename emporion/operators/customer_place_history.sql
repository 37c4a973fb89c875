WITH v AS (SELECT order_id, SUM(price::DECIMAL(18,2) + freight_value::DECIMAL(18,2)) AS value FROM order_items GROUP BY 1),
o AS (SELECT customer_unique_id AS p, customer_zip_code_prefix AS zip, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS t, order_id, coalesce(value, 0) AS value,
  row_number() OVER (PARTITION BY customer_unique_id ORDER BY TRY_CAST(order_purchase_timestamp AS TIMESTAMP), order_id) AS n
  FROM shop_orders JOIN buyers USING (customer_id) LEFT JOIN v USING (order_id) WHERE customer_unique_id IS NOT NULL),
m AS (SELECT a.*, (SELECT COUNT(*) FROM o b JOIN o c ON c.p = b.p AND c.n = b.n - 1 WHERE b.p = a.p AND b.n <= a.n AND b.zip IS DISTINCT FROM c.zip) + 1 AS period FROM o a),
g AS (SELECT p, period, MIN(zip) AS zip, MIN(t) AS since, COUNT(*) AS orders, SUM(value)::DOUBLE AS value FROM m GROUP BY p, period)
SELECT g.p AS customer_unique_id, CAST(g.period AS BIGINT) AS period_no, g.zip AS zip_code_prefix, g.since AS valid_from, h.since AS valid_to, h.p IS NULL AS is_current, g.orders, g.value AS order_value
FROM g LEFT JOIN g h ON h.p = g.p AND h.period = g.period + 1
