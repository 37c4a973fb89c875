WITH e AS (SELECT visitorid, itemid, timestamp AS t, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS type FROM web_events)
SELECT visitorid AS visitor_id, itemid AS item_id, COUNT(*) AS open_adds, epoch_ms(MIN(t)) AS first_added_at, epoch_ms(MAX(t)) AS last_added_at
FROM e a WHERE type = 'addtocart' AND NOT EXISTS (
  SELECT 1 FROM e b WHERE b.type = 'transaction' AND b.visitorid = a.visitorid AND b.itemid = a.itemid AND b.t >= a.t)
GROUP BY visitorid, itemid
