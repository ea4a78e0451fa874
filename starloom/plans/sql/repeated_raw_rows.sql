SELECT 'customers' AS entity, count(*) AS groups, coalesce(sum(n - 1), 0) AS extra_rows
FROM (SELECT count(*) AS n FROM customers_raw GROUP BY customer_id, customer_name, region, file_name, load_timestamp HAVING count(*) > 1)
UNION ALL
SELECT 'products', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM products_raw GROUP BY product_id, product_name, category, file_name, load_timestamp HAVING count(*) > 1)
UNION ALL
SELECT 'orders', count(*), coalesce(sum(n - 1), 0)
FROM (SELECT count(*) AS n FROM orders_raw GROUP BY order_id, customer_id, product_id, order_date, quantity, sales_amount, file_name, load_timestamp HAVING count(*) > 1)
