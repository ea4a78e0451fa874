SELECT 'customers' AS entity, file_name, count(*) AS rows, min(load_timestamp) AS first_load_timestamp,
  max(load_timestamp) AS last_load_timestamp FROM customers_raw GROUP BY file_name
UNION ALL
SELECT 'products' AS entity, file_name, count(*) AS rows, min(load_timestamp) AS first_load_timestamp,
  max(load_timestamp) AS last_load_timestamp FROM products_raw GROUP BY file_name
UNION ALL
SELECT 'orders' AS entity, file_name, count(*) AS rows, min(load_timestamp) AS first_load_timestamp,
  max(load_timestamp) AS last_load_timestamp FROM orders_raw GROUP BY file_name
