SELECT s.*
FROM snap_orders s JOIN shop_orders l ON s.order_number = l.order_number
WHERE s.status IS DISTINCT FROM l.status
