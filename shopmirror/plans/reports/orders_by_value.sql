WITH valued AS (
    SELECT o.order_number,
           count(d.order_number) AS line_count,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS order_value
    FROM shop_orders o LEFT JOIN shop_orderdetails d ON d.order_number = o.order_number
    GROUP BY o.order_number
)
SELECT *, row_number() OVER (ORDER BY order_value DESC NULLS LAST, order_number) AS position
FROM valued
