WITH uses (table_name, column_name, value, is_known) AS (
    SELECT 'shop_customers', 'sales_rep_employee_number', sales_rep_employee_number::TEXT,
           sales_rep_employee_number IN (SELECT employee_number FROM shop_employees)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_employees', 'office_code', office_code::TEXT,
           office_code IN (SELECT office_code FROM shop_offices)
    FROM shop_employees
    UNION ALL
    SELECT 'shop_employees', 'reports_to', reports_to::TEXT,
           reports_to IN (SELECT employee_number FROM shop_employees)
    FROM shop_employees
    UNION ALL
    SELECT 'shop_orderdetails', 'order_number', order_number::TEXT,
           order_number IN (SELECT order_number FROM shop_orders)
    FROM shop_orderdetails
    UNION ALL
    SELECT 'shop_orderdetails', 'product_code', product_code::TEXT,
           product_code IN (SELECT product_code FROM shop_products)
    FROM shop_orderdetails
    UNION ALL
    SELECT 'shop_orders', 'customer_number', customer_number::TEXT,
           customer_number IN (SELECT customer_number FROM shop_customers)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_payments', 'customer_number', customer_number::TEXT,
           customer_number IN (SELECT customer_number FROM shop_customers)
    FROM shop_payments
    UNION ALL
    SELECT 'shop_products', 'product_line', product_line::TEXT,
           product_line IN (SELECT product_line FROM shop_product_lines)
    FROM shop_products
), checks (table_name, column_name) AS (
    VALUES
        ('shop_customers', 'sales_rep_employee_number'),
        ('shop_employees', 'office_code'),
        ('shop_employees', 'reports_to'),
        ('shop_orderdetails', 'order_number'),
        ('shop_orderdetails', 'product_code'),
        ('shop_orders', 'customer_number'),
        ('shop_payments', 'customer_number'),
        ('shop_products', 'product_line')
)
SELECT table_name, column_name,
       count(uses.table_name) AS row_count,
       count(uses.table_name) - count(value) AS null_count,
       count(value) FILTER (NOT is_known) AS orphan_count,
       count(DISTINCT value) FILTER (NOT is_known) AS missing_keys
FROM checks LEFT JOIN uses USING (table_name, column_name)
GROUP BY 1, 2
