SELECT substr(email, 1, n) AS mailbox, count(*) AS employee_count
FROM (SELECT *, strpos(email, '@') - 1 AS n FROM shop_employees)
WHERE n > 0
GROUP BY mailbox
HAVING count(*) > 1
