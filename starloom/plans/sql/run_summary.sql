WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY layer_name ORDER BY end_time DESC, run_id DESC) AS rn FROM load_log) WHERE rn = 1
),
s AS (
  SELECT coalesce(max(rows_processed) FILTER (WHERE layer_name = 'CUSTOMERS_STAGING'), 0) AS customers_processed,
         coalesce(max(rows_processed) FILTER (WHERE layer_name = 'PRODUCTS_STAGING'), 0) AS products_processed,
         coalesce(max(rows_processed) FILTER (WHERE layer_name = 'ORDERS_STAGING'), 0) AS orders_processed,
         coalesce(max(rows_rejected) FILTER (WHERE layer_name = 'ORDERS_STAGING'), 0) AS rejected_records,
         CASE WHEN count(*) FILTER (WHERE status = 'SUCCESS' AND layer_name IN ('CUSTOMERS_STAGING', 'PRODUCTS_STAGING', 'ORDERS_STAGING', 'CORE')) = 4
              THEN 'SUCCESS' ELSE 'FAILED' END AS status
  FROM latest
)
SELECT *, 'Daily warehouse load summary' || chr(10) || chr(10) || 'Customers Processed: ' || customers_processed || chr(10)
  || 'Products Processed: ' || products_processed || chr(10) || 'Orders Processed: ' || orders_processed || chr(10)
  || 'Rejected Records: ' || rejected_records || chr(10) || 'Pipeline Status: ' || status AS message
FROM s
