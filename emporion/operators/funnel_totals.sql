SELECT CAST(V AS BIGINT) AS total_views, CAST(A AS BIGINT) AS total_addtocarts, CAST(T AS BIGINT) AS total_transactions,
  (CAST(A AS DOUBLE) * 100 / NULLIF(CAST(V AS DOUBLE), 0)) AS view_to_cart_rate, (CAST(T AS DOUBLE) * 100 / NULLIF(CAST(A AS DOUBLE), 0)) AS cart_to_purchase_rate, (CAST(T AS DOUBLE) * 100 / NULLIF(CAST(V AS DOUBLE), 0)) AS overall_conversion_rate, (CAST(V - A AS DOUBLE) * 100 / NULLIF(CAST(V AS DOUBLE), 0)) AS view_to_cart_drop_off_pct FROM (SELECT COUNT(*) FILTER (WHERE t = 'view') AS V, COUNT(*) FILTER (WHERE t = 'addtocart') AS A, COUNT(*) FILTER (WHERE t = 'transaction') AS T FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events))
