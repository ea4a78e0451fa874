WITH customers_raw_part_e AS (SELECT * FROM customers_raw WHERE load_timestamp < TIMESTAMP '2024-07-01 00:00:00'),
products_raw_part_e AS (SELECT * FROM products_raw WHERE load_timestamp < TIMESTAMP '2024-07-01 00:00:00'),
orders_raw_part_e AS (SELECT * FROM orders_raw WHERE load_timestamp < TIMESTAMP '2024-07-01 00:00:00'),
customers_raw_part_i AS (SELECT * FROM customers_raw WHERE load_timestamp >= TIMESTAMP '2024-07-01 00:00:00'),
products_raw_part_i AS (SELECT * FROM products_raw WHERE load_timestamp >= TIMESTAMP '2024-07-01 00:00:00'),
orders_raw_part_i AS (SELECT * FROM orders_raw WHERE load_timestamp >= TIMESTAMP '2024-07-01 00:00:00'),
cust_clean_e AS (
  SELECT (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS customer_id, trim(customer_name, ' ') AS customer_name,
         upper(trim(region, ' ')) AS region, file_name, load_timestamp
  FROM customers_raw_part_e WHERE coalesce((CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(customer_name, ' ') <> '', false) AND coalesce(trim(region, ' ') <> '', false), false)
),
cust_latest_e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC NULLS LAST,
           file_name DESC NULLS LAST, customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM cust_clean_e) WHERE rn = 1
),
prod_clean_e AS (
  SELECT (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS product_id, trim(product_name, ' ') AS product_name,
         trim(category, ' ') AS category, file_name, load_timestamp
  FROM products_raw_part_e WHERE coalesce((CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(product_name, ' ') <> '', false) AND coalesce(trim(category, ' ') <> '', false), false)
),
prod_latest_e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_timestamp DESC NULLS LAST,
           file_name DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM prod_clean_e) WHERE rn = 1
),
ord_clean_e AS (
  SELECT (CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS order_id, (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS customer_id, (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS product_id,
         coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END) AS order_date, (CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS quantity, (CASE WHEN regexp_full_match(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(12,2)) END) AS sales_amount,
         file_name, load_timestamp
  FROM orders_raw_part_e WHERE coalesce((CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) > 0 AND (CASE WHEN regexp_full_match(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(12,2)) END) >= 0, false)
),
ord_latest_e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC NULLS LAST,
           file_name DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           order_date DESC NULLS LAST, quantity DESC NULLS LAST, sales_amount DESC NULLS LAST) AS rn
    FROM ord_clean_e) WHERE rn = 1
),
report_e AS (
  SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.region, o.product_id,
         p.product_name, p.category, o.quantity, o.sales_amount
  FROM ord_latest_e o JOIN cust_latest_e c USING (customer_id) JOIN prod_latest_e p USING (product_id)
),
cust_clean_i AS (
  SELECT (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS customer_id, trim(customer_name, ' ') AS customer_name,
         upper(trim(region, ' ')) AS region, file_name, load_timestamp
  FROM customers_raw_part_i WHERE coalesce((CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(customer_name, ' ') <> '', false) AND coalesce(trim(region, ' ') <> '', false), false)
),
cust_latest_i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC NULLS LAST,
           file_name DESC NULLS LAST, customer_name DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM cust_clean_i) WHERE rn = 1
),
prod_clean_i AS (
  SELECT (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS product_id, trim(product_name, ' ') AS product_name,
         trim(category, ' ') AS category, file_name, load_timestamp
  FROM products_raw_part_i WHERE coalesce((CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(trim(product_name, ' ') <> '', false) AND coalesce(trim(category, ' ') <> '', false), false)
),
prod_latest_i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_timestamp DESC NULLS LAST,
           file_name DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM prod_clean_i) WHERE rn = 1
),
ord_clean_i AS (
  SELECT (CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS order_id, (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS customer_id, (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS product_id,
         coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END) AS order_date, (CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) AS quantity, (CASE WHEN regexp_full_match(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(12,2)) END) AS sales_amount,
         file_name, load_timestamp
  FROM orders_raw_part_i WHERE coalesce((CASE WHEN regexp_full_match(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(order_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) IS NOT NULL AND coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,0)) END) > 0 AND (CASE WHEN regexp_full_match(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sales_amount, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(12,2)) END) >= 0, false)
),
ord_latest_i AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC NULLS LAST,
           file_name DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
           order_date DESC NULLS LAST, quantity DESC NULLS LAST, sales_amount DESC NULLS LAST) AS rn
    FROM ord_clean_i) WHERE rn = 1
),
report_i AS (
  SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.region, o.product_id,
         p.product_name, p.category, o.quantity, o.sales_amount
  FROM ord_latest_i o JOIN cust_latest_i c USING (customer_id) JOIN prod_latest_i p USING (product_id)
)
SELECT i.* FROM cust_latest_i i
WHERE NOT EXISTS (SELECT 1 FROM cust_latest_e e WHERE e.customer_id = i.customer_id
  AND e.customer_name IS NOT DISTINCT FROM i.customer_name AND e.region IS NOT DISTINCT FROM i.region)
