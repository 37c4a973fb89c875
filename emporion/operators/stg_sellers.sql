SELECT seller_id, CASE WHEN length(CAST(seller_zip_code_prefix AS VARCHAR)) >= 5 THEN CAST(seller_zip_code_prefix AS VARCHAR) ELSE lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0') END AS seller_zip_code_prefix,
  lower(regexp_replace(seller_city, '^\s+|\s+$', '', 'g')) AS seller_city, upper(regexp_replace(seller_state, '^\s+|\s+$', '', 'g')) AS seller_state FROM sellers
