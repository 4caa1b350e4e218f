WITH buyers AS (
    SELECT customer_number, customer_name, country,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
    FROM shop_orderdetails
    JOIN shop_orders USING (order_number)
    JOIN shop_customers USING (customer_number)
    WHERE status = 'Shipped' AND year(order_date) = 2005
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_number)::INT AS position
FROM buyers
WHERE revenue IS NOT NULL
QUALIFY position <= 100
