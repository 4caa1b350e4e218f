WITH deciding AS (
    SELECT * FROM order_changes
    WHERE changed_at < TIMESTAMP '2006-04-16 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY change_id DESC) = 1
)
SELECT * FROM shop_orders ANTI JOIN deciding USING (order_number)
UNION ALL
SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number
FROM deciding WHERE op <> 'D'
