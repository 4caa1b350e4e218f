SELECT employee_number,
       CASE
           WHEN n > 2 THEN substr(email, 1, 1) || repeat('*', n - 2) || substr(email, n)
           WHEN n > 0 THEN repeat('*', n) || substr(email, n + 1)
       END AS masked_email
FROM (SELECT *, strpos(email, '@') - 1 AS n FROM shop_employees)
