WITH reports AS (
    SELECT 'cancelled_count_by_country' AS dataset, country AS label,
           count(*)::DECIMAL(31, 2) AS measure
    FROM shop_orders JOIN shop_customers USING (customer_number)
    WHERE status = 'Cancelled'
    GROUP BY country
    UNION ALL
    SELECT 'revenue_product_line', product_line,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2)
    FROM shop_orderdetails
    JOIN shop_orders USING (order_number)
    JOIN shop_products USING (product_code)
    JOIN shop_product_lines USING (product_line)
    WHERE status = 'Shipped' AND year(order_date) = 2005
    GROUP BY product_line
), winners AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY dataset ORDER BY measure DESC NULLS LAST, label NULLS LAST
    ) = 1
), sizes (dataset, row_count) AS (
    SELECT 'shop_customers', count(*) FROM shop_customers
    UNION ALL SELECT 'shop_employees', count(*) FROM shop_employees
    UNION ALL SELECT 'shop_offices', count(*) FROM shop_offices
    UNION ALL SELECT 'shop_orderdetails', count(*) FROM shop_orderdetails
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
    UNION ALL SELECT 'shop_product_lines', count(*) FROM shop_product_lines
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products
    UNION ALL SELECT 'japan_employees', count(*) FROM shop_employees WHERE office_code = '5'
    UNION ALL SELECT 'cancelled_count_by_country', count(*)
              FROM reports WHERE dataset = 'cancelled_count_by_country'
    UNION ALL SELECT 'revenue_product_line', count(*)
              FROM reports WHERE dataset = 'revenue_product_line'
)
SELECT dataset, row_count, label AS top_label, measure AS top_value
FROM sizes LEFT JOIN winners USING (dataset)
