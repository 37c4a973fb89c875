SELECT cohort_month, MAX(cohort_size) AS cohort_size, MAX(retention_pct) FILTER (WHERE months_since_first = 0) AS "Month 0", MAX(retention_pct) FILTER (WHERE months_since_first = 1) AS "Month 1", MAX(retention_pct) FILTER (WHERE months_since_first = 2) AS "Month 2", MAX(retention_pct) FILTER (WHERE months_since_first = 3) AS "Month 3", MAX(retention_pct) FILTER (WHERE months_since_first = 4) AS "Month 4", MAX(retention_pct) FILTER (WHERE months_since_first = 5) AS "Month 5", MAX(retention_pct) FILTER (WHERE months_since_first = 6) AS "Month 6", MAX(retention_pct) FILTER (WHERE months_since_first = 7) AS "Month 7", MAX(retention_pct) FILTER (WHERE months_since_first = 8) AS "Month 8", MAX(retention_pct) FILTER (WHERE months_since_first = 9) AS "Month 9", MAX(retention_pct) FILTER (WHERE months_since_first = 10) AS "Month 10", MAX(retention_pct) FILTER (WHERE months_since_first = 11) AS "Month 11" FROM (WITH pm AS (SELECT DISTINCT b.customer_unique_id AS p, CAST(date_trunc('month', CAST(TRY_CAST(o.order_purchase_timestamp AS TIMESTAMP) AS DATE)) AS DATE) AS m
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id WHERE o.order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND b.customer_unique_id IS NOT NULL),
c AS (SELECT p, m, MIN(m) OVER (PARTITION BY p) AS cohort_month FROM pm),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since_first, COUNT(*) AS active FROM c GROUP BY 1, 2)
SELECT cohort_month, months_since_first, CAST(active AS BIGINT) AS active_customers,
  CAST(MAX(CASE WHEN months_since_first = 0 THEN active END) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size,
  CAST(round(CAST(((CAST(active AS DOUBLE) * 100 / NULLIF(CAST(MAX(CASE WHEN months_since_first = 0 THEN active END) OVER (PARTITION BY cohort_month) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS retention_pct
FROM a WHERE months_since_first BETWEEN 0 AND 11) GROUP BY cohort_month
