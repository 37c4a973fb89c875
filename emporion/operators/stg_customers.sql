SELECT customer_id, customer_unique_id, CASE WHEN length(CAST(customer_zip_code_prefix AS VARCHAR)) >= 5 THEN CAST(customer_zip_code_prefix AS VARCHAR) ELSE lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0') END AS customer_zip_code_prefix,
  lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g')) AS customer_city, upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS customer_state FROM buyers
