WITH w AS (
  SELECT * FROM load_log WHERE layer_name IN ('CUSTOMERS_STAGING', 'PRODUCTS_STAGING', 'ORDERS_STAGING', 'CORE')
    AND start_time BETWEEN TIMESTAMP '2024-06-15 05:30:00' AND TIMESTAMP '2024-06-15 06:30:00'
  ORDER BY start_time DESC LIMIT 20
)
SELECT rank() OVER (ORDER BY start_time DESC) AS position, run_id, layer_name, status, error_message, start_time, end_time FROM w
