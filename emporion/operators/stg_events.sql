SELECT visitorid AS visitor_id, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS event_type, itemid AS item_id, epoch_ms(timestamp) AS event_datetime, CAST(epoch_ms(timestamp) AS DATE) AS event_date FROM web_events
