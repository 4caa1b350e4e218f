WITH entries AS (
    SELECT 'before' AS kind, order_date FROM snap_orders
    UNION ALL SELECT 'after', order_date FROM shop_orders
    UNION ALL SELECT 'differs', order_date FROM (FROM snap_orders EXCEPT FROM shop_orders)
    UNION ALL SELECT 'differs', order_date FROM (FROM shop_orders EXCEPT FROM snap_orders)
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'after') AS rows_after,
       bool_or(kind = 'differs') AS rewritten
FROM entries
GROUP BY 1
