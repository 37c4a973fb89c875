WITH e AS (SELECT visitorid AS v, itemid AS i, timestamp AS t, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS type FROM web_events),
carted AS (SELECT DISTINCT a.v, a.i, a.t AS viewed, b.t AS added FROM e a JOIN e b USING (v, i) WHERE a.type = 'view' AND b.type = 'addtocart' AND b.t BETWEEN a.t AND a.t + 604800000),
bought AS (SELECT DISTINCT c.v, c.i FROM carted c JOIN e b USING (v, i) WHERE b.type = 'transaction' AND b.t BETWEEN c.added AND c.viewed + 604800000),
viewed AS (SELECT i, COUNT(DISTINCT v) AS viewers FROM e WHERE type = 'view' GROUP BY 1),
c AS (SELECT i, COUNT(DISTINCT v) AS carters FROM carted GROUP BY 1),
b AS (SELECT i, COUNT(*) AS buyers FROM bought GROUP BY 1)
SELECT i AS item_id, viewers, coalesce(carters, 0) AS carters, coalesce(buyers, 0) AS buyers, 100.0 * coalesce(carters, 0) / viewers AS view_to_cart_pct,
  100.0 * coalesce(buyers, 0) / carters AS cart_to_purchase_pct
FROM viewed LEFT JOIN c USING (i) LEFT JOIN b USING (i)
