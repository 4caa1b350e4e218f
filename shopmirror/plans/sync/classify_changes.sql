SELECT order_number,
       CASE
           WHEN order_number NOT IN (SELECT order_number FROM snap_orders) THEN 'insert'
           WHEN order_number IN (
               SELECT order_number FROM (FROM shop_orders EXCEPT FROM snap_orders)
           ) THEN 'update'
           ELSE 'unchanged'
       END AS change_type
FROM shop_orders
UNION ALL
SELECT order_number, 'delete' FROM snap_orders ANTI JOIN shop_orders USING (order_number)
