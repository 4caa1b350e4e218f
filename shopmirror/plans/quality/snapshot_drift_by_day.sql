WITH entries AS (
    SELECT 'live' AS kind, order_date FROM shop_orders
    UNION ALL SELECT 'snapshot', order_date FROM snap_orders
    UNION ALL SELECT 'differs', order_date FROM (FROM snap_orders EXCEPT FROM shop_orders)
    UNION ALL SELECT 'differs', order_date FROM (FROM shop_orders EXCEPT FROM snap_orders)
)
SELECT order_date,
       count(*) FILTER (kind = 'live') AS live_count,
       count(*) FILTER (kind = 'snapshot') AS snapshot_count,
       bool_or(kind = 'differs') AS drifted
FROM entries
GROUP BY order_date
