WITH items AS (
    SELECT DISTINCT order_number, product_code
    FROM shop_orderdetails JOIN shop_orders USING (order_number)
    WHERE status = 'Shipped'
), best AS (
    SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS order_count
    FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_code < b.product_code
    GROUP BY 1, 2
    ORDER BY order_count DESC, product_a, product_b
    LIMIT 100
)
SELECT *, row_number() OVER (ORDER BY order_count DESC, product_a, product_b)::INT AS position
FROM best
