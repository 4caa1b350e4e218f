WITH sold AS (
    SELECT product_line, product_code, product_name,
           sum(quantity_ordered)::BIGINT AS units,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
    FROM shop_orderdetails
    JOIN shop_orders USING (order_number)
    JOIN shop_products USING (product_code)
    JOIN shop_product_lines USING (product_line)
    WHERE status = 'Shipped' AND year(order_date) = 2005
      AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
       row_number() OVER (
           PARTITION BY product_line ORDER BY revenue DESC, product_code
       )::INT AS position
FROM sold
QUALIFY position <= 5
