SELECT *, coalesce((CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(customer_name, ' ') <> '', false) AND coalesce(trim(region, ' ') <> '', false), false) AS is_valid FROM customers_raw
