SELECT region AS raw_region, nullif(upper(trim(region, ' ')), '') AS cleaned, count(*) AS rows
FROM customers_raw GROUP BY region
