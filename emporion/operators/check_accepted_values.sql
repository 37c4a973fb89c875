SELECT *, observed = 0 AS passed FROM (
SELECT 'shop_orders' AS table_name, 'accepted_values' AS check_name, 'order_status' AS column_name, CAST(COUNT(*) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'invoiced', 'processing', 'created', 'approved')) AS BIGINT) AS observed FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
UNION ALL SELECT 'web_events', 'accepted_values', 'event', CAST(COUNT(*) FILTER (WHERE lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) IS NOT NULL AND lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) NOT IN ('view', 'addtocart', 'transaction')) AS BIGINT) FROM web_events
UNION ALL SELECT 'campaigns', 'accepted_values', 'channel', CAST(COUNT(*) FILTER (WHERE channel NOT IN ('Google Search', 'Instagram', 'Facebook', 'Email', 'Organic')) AS BIGINT) FROM campaigns
UNION ALL SELECT 'order_payments', 'accepted_values', 'payment_type', CAST(COUNT(*) FILTER (WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS BIGINT) FROM order_payments)
