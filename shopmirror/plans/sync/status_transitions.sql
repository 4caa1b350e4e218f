SELECT CASE
           WHEN l.order_number IS NULL THEN 'snapshot_only'
           WHEN s.order_number IS NULL THEN 'live_only'
           ELSE 'both'
       END AS presence,
       s.status AS old_status,
       l.status AS new_status,
       count(*) AS order_count
FROM snap_orders s FULL JOIN shop_orders l ON s.order_number = l.order_number
GROUP BY 1, 2, 3
