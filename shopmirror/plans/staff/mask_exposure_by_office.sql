WITH masked AS (
    SELECT office_code, email,
           CASE
               WHEN n > 2 THEN substr(email, 1, 1) || repeat('*', n - 2) || substr(email, n)
               WHEN n > 0 THEN repeat('*', n) || substr(email, n + 1)
           END AS mask
    FROM (SELECT *, strpos(email, '@') - 1 AS n FROM shop_employees)
), sized AS (
    SELECT *, count(DISTINCT email) OVER (PARTITION BY office_code, mask) AS addresses FROM masked
)
SELECT office_code,
       count(*) AS employee_count,
       count(*) FILTER (mask IS NULL) AS invalid_count,
       count(DISTINCT email) FILTER (mask IS NOT NULL) AS address_count,
       count(DISTINCT mask) AS mask_count,
       count(DISTINCT mask) FILTER (addresses = 1) AS singled_out
FROM sized
GROUP BY office_code
