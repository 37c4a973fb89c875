WITH o AS (SELECT customer_id, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS t FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
n AS (SELECT customer_unique_id AS p, t::DATE AS d, row_number() OVER (PARTITION BY customer_unique_id ORDER BY t) AS nth FROM o JOIN buyers USING (customer_id) WHERE customer_unique_id IS NOT NULL),
w AS (SELECT p, MIN(d) FILTER (nth = 1) AS a, MIN(d) FILTER (nth = 2) AS b FROM n GROUP BY p),
x AS (SELECT coalesce(b, (SELECT MAX(t::DATE) FROM o)) - a AS days, b IS NOT NULL AS back FROM w),
r AS (SELECT days, COUNT(*) AS returned, (SELECT COUNT(*) FROM x y WHERE y.days >= x.days) AS at_risk FROM x WHERE back GROUP BY days)
SELECT CAST(days AS BIGINT) AS days_since_first, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS not_returned_share FROM r
