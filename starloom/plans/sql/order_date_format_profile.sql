SELECT CASE WHEN order_date IS NULL THEN 'null'
  WHEN coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}') THEN CAST(try_strptime(order_date, '%d-%b-%Y') AS DATE) END) IS NULL THEN 'invalid'
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
  WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN 'unpadded'
  WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'slash'
  ELSE 'month_name' END AS format_class, count(*) AS rows
FROM orders_raw GROUP BY 1
