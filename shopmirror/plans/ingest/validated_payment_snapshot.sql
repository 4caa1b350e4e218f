SELECT customer_number, check_number, payment_date, amount,
       count(*) AS copies,
       CASE
           WHEN customer_number IS NULL OR check_number IS NULL THEN 'no_key'
           WHEN count(*) OVER (PARTITION BY customer_number, check_number) > 1 THEN 'conflict'
           ELSE 'loaded'
       END AS verdict
FROM shop_payments
GROUP BY 1, 2, 3, 4
