WITH e AS (SELECT visitorid, timestamp AS t, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS type FROM web_events),
marked AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY visitorid ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS opens FROM e),
numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY visitorid ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM marked)
SELECT visitorid AS visitor_id, epoch_ms(MIN(t)) AS session_start, epoch_ms(MAX(t)) AS session_end, COUNT(*) AS event_count,
  COUNT(*) FILTER (type = 'view') AS view_count, COUNT(*) FILTER (type = 'addtocart') AS addtocart_count, COUNT(*) FILTER (type = 'transaction') AS transaction_count,
  MAX(CASE type WHEN 'transaction' THEN 3 WHEN 'addtocart' THEN 2 WHEN 'view' THEN 1 ELSE 0 END) AS max_funnel_stage
FROM numbered GROUP BY visitorid, session
