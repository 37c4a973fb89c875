SELECT event_date, total_views, total_addtocarts, total_transactions, total_views / 50.0 AS views_scaled FROM (SELECT event_date, CAST(COUNT(*) AS BIGINT) AS unique_visitors, CAST(SUM(view_count) AS BIGINT) AS total_views,
  CAST(SUM(addtocart_count) AS BIGINT) AS total_addtocarts, CAST(SUM(transaction_count) AS BIGINT) AS total_transactions
FROM (SELECT visitorid AS visitor_id, d AS event_date, COUNT(*) FILTER (WHERE t = 'view') AS view_count,
  COUNT(*) FILTER (WHERE t = 'addtocart') AS addtocart_count, COUNT(*) FILTER (WHERE t = 'transaction') AS transaction_count,
  CAST(MAX(CASE t WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 ELSE 0 END) AS INTEGER) AS max_funnel_stage
FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events) GROUP BY visitorid, d) GROUP BY event_date)
