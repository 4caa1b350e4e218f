WITH earlier AS (
    SELECT order_number, country
    FROM snap_orders JOIN shop_customers USING (customer_number)
    WHERE status = 'Cancelled'
), later AS (
    SELECT order_number, country
    FROM shop_orders JOIN shop_customers USING (customer_number)
    WHERE status = 'Cancelled'
), entries AS (
    SELECT 'old' AS kind, * FROM earlier
    UNION ALL SELECT 'new', * FROM later
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
)
SELECT country,
       count(*) FILTER (kind = 'old') AS old_count,
       count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'removed') AS removed,
       count(*) FILTER (kind = 'new') AS new_count
FROM entries
GROUP BY country
