WITH credited AS (
    SELECT office_code, status,
           (SELECT sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2)
            FROM shop_orderdetails d WHERE d.order_number = o.order_number) AS order_value
    FROM shop_orders o
    JOIN shop_customers USING (customer_number)
    JOIN shop_employees ON employee_number = sales_rep_employee_number
    WHERE year(order_date) = 2005
)
SELECT office_code, country,
       count(*) FILTER (status = 'Shipped') AS shipped_orders,
       count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
       coalesce(sum(order_value) FILTER (status = 'Shipped'), 0)::DECIMAL(31, 2) AS revenue
FROM shop_offices LEFT JOIN credited USING (office_code)
GROUP BY office_code, country
