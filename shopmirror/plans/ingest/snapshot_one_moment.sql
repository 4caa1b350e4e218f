WITH latest AS (
    SELECT order_number, arg_max(op, change_id) = 'D' AS deleted FROM order_changes GROUP BY 1
), existing AS (
    SELECT order_number FROM shop_orders ANTI JOIN latest USING (order_number)
    UNION ALL
    SELECT order_number FROM latest WHERE NOT deleted
), moment AS (
    SELECT max(change_id) FROM order_changes
)
SELECT 'shop_orderdetails' AS table_name, (FROM moment) AS log_position, count(*) AS row_count
FROM shop_orderdetails ANTI JOIN (FROM latest WHERE deleted) USING (order_number)
UNION ALL SELECT 'shop_orders', (FROM moment), count(*) FROM existing
UNION ALL SELECT 'shop_customers', NULL, count(*) FROM shop_customers
UNION ALL SELECT 'shop_employees', NULL, count(*) FROM shop_employees
UNION ALL SELECT 'shop_offices', NULL, count(*) FROM shop_offices
UNION ALL SELECT 'shop_payments', NULL, count(*) FROM shop_payments
UNION ALL SELECT 'shop_product_lines', NULL, count(*) FROM shop_product_lines
UNION ALL SELECT 'shop_products', NULL, count(*) FROM shop_products
