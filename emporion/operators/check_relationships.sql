WITH o AS (
  SELECT order_id, TRY_CAST(order_purchase_timestamp AS TIMESTAMP)::DATE AS day, order_status, customer_unique_id AS person
  FROM shop_orders LEFT JOIN buyers USING (customer_id) WHERE order_status NOT IN ('canceled', 'unavailable')),
calendar AS (SELECT CAST(d AS DATE) AS k FROM generate_series(DATE '2016-09-01', DATE '2018-10-01', INTERVAL 1 DAY) s(d)),
people AS (SELECT DISTINCT person AS k FROM o WHERE person IS NOT NULL),
scored AS (SELECT DISTINCT person AS k FROM o WHERE person IS NOT NULL AND order_status = 'delivered'),
days AS (SELECT DISTINCT CAST(epoch_ms(timestamp) AS DATE) AS k FROM web_events),
found AS (
  SELECT 'fact_orders' AS child_table, 'order_date' AS child_column, 'dim_date' AS parent_table, 'date_day' AS parent_column,
    COUNT(*) AS child_rows, COUNT(*) FILTER (day IS NULL) AS null_rows, COUNT(*) FILTER (day IS NOT NULL AND day NOT IN (SELECT k FROM calendar)) AS orphan_rows FROM o
  UNION ALL SELECT 'fact_events', 'event_date', 'dim_date', 'date_day', COUNT(*), COUNT(*) FILTER (k IS NULL), COUNT(*) FILTER (k NOT IN (SELECT k FROM calendar)) FROM days
  UNION ALL SELECT 'fact_orders', 'customer_unique_id', 'dim_customer', 'customer_key', COUNT(*), COUNT(*) FILTER (person IS NULL), COUNT(*) FILTER (person NOT IN (SELECT k FROM people)) FROM o
  UNION ALL SELECT 'fact_rfm', 'customer_unique_id', 'dim_customer', 'customer_key', COUNT(*), COUNT(*) FILTER (k IS NULL), COUNT(*) FILTER (k NOT IN (SELECT k FROM people)) FROM scored
  UNION ALL SELECT 'fact_order_item', 'product_id', 'dim_product', 'product_key', COUNT(*), COUNT(*) FILTER (product_id IS NULL), COUNT(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) FROM order_items
  UNION ALL SELECT 'fact_order_item', 'order_id', 'fact_orders', 'order_id', COUNT(*), COUNT(*) FILTER (order_id IS NULL), COUNT(*) FILTER (order_id NOT IN (SELECT order_id FROM o)) FROM order_items)
SELECT *, orphan_rows = 0 AS passed FROM found
