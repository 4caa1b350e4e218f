SELECT * FROM snap_orders
UNION ALL
SELECT * FROM shop_orders
WHERE coalesce(order_number > (SELECT max(order_number) FROM snap_orders), true)
