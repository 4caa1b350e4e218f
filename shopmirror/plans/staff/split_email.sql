SELECT employee_number,
       coalesce(n > 0, false) AS is_valid,
       CASE WHEN n > 0 THEN substr(email, 1, n) END AS local_part,
       CASE WHEN n > 0 THEN substr(email, n + 2) END AS email_domain
FROM (SELECT *, strpos(email, '@') - 1 AS n FROM shop_employees)
