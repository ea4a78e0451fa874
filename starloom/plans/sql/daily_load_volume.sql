SELECT 'customers' AS entity, CAST(load_timestamp AS DATE) AS load_date, count(DISTINCT file_name) AS files,
  count(*) AS raw_rows, count(*) FILTER (WHERE coalesce((CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(customer_name, ' ') <> '', false) AND coalesce(trim(region, ' ') <> '', false), false)) AS valid_rows FROM customers_raw GROUP BY 2
UNION ALL
SELECT 'products' AS entity, CAST(load_timestamp AS DATE) AS load_date, count(DISTINCT file_name) AS files,
  count(*) AS raw_rows, count(*) FILTER (WHERE coalesce((CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(product_name, ' ') <> '', false) AND coalesce(trim(category, ' ') <> '', false), false)) AS valid_rows FROM products_raw GROUP BY 2
UNION ALL
SELECT 'orders' AS entity, CAST(load_timestamp AS DATE) AS load_date, count(DISTINCT file_name) AS files,
  count(*) AS raw_rows, count(*) FILTER (WHERE coalesce((CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) > 0 AND (CASE WHEN regexp_full_match(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(12,2)) END) >= 0, false)) AS valid_rows FROM orders_raw GROUP BY 2
