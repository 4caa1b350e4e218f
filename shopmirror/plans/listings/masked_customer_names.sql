SELECT customer_number,
       CASE
           WHEN n > 2
           THEN substr(customer_name, 1, 1) || repeat('*', n - 2) || substr(customer_name, n)
           ELSE repeat('*', n)
       END AS masked_name,
       country
FROM (SELECT *, length(customer_name) AS n FROM shop_customers)
