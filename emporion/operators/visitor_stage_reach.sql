SELECT CAST(stage_order AS INTEGER) AS stage_order, t AS event_type, visitors,
  CAST(round(CAST(((CAST(visitors AS DOUBLE) * 100 / NULLIF(CAST(FIRST_VALUE(visitors) OVER (ORDER BY stage_order) AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_views
FROM (SELECT t, list_position(['view', 'addtocart', 'transaction'], t) AS stage_order, CAST(COUNT(DISTINCT visitorid) AS BIGINT) AS visitors
  FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events) WHERE t IN ('view', 'addtocart', 'transaction') GROUP BY t)
