WITH deciding AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM shop_orders ANTI JOIN deciding USING (order_number)
UNION ALL
SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number,
       change_id
FROM deciding WHERE op <> 'D'
