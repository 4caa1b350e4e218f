WITH modified AS (
    SELECT customer_number
    FROM (SELECT * EXCLUDE (postal_code) FROM shop_customers EXCEPT FROM snap_customers)
)
SELECT * EXCLUDE (postal_code), postal_code,
       CASE
           WHEN customer_number NOT IN (SELECT customer_number FROM snap_customers) THEN 'insert'
           WHEN customer_number IN (FROM modified) THEN 'update'
           WHEN postal_code IS NOT NULL THEN 'filled'
           ELSE 'unchanged'
       END AS change_type
FROM shop_customers
UNION ALL
SELECT *, NULL, 'kept' FROM snap_customers ANTI JOIN shop_customers USING (customer_number)
