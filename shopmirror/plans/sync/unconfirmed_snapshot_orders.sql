SELECT *
FROM snap_orders
ANTI JOIN shop_orders USING (
    order_number, order_date, required_date, shipped_date, status, comments, customer_number
)
