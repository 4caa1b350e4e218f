WITH earlier AS (
    SELECT product_line,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS old_revenue
    FROM snap_orderdetails
    JOIN snap_orders USING (order_number)
    JOIN shop_products USING (product_code)
    JOIN snap_product_lines USING (product_line)
    WHERE status = 'Shipped' AND year(order_date) = 2005
    GROUP BY product_line
), later AS (
    SELECT product_line,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS new_revenue
    FROM shop_orderdetails
    JOIN shop_orders USING (order_number)
    JOIN shop_products USING (product_code)
    JOIN shop_product_lines USING (product_line)
    WHERE status = 'Shipped' AND year(order_date) = 2005
    GROUP BY product_line
)
SELECT product_line, old_revenue, new_revenue,
       (coalesce(new_revenue, 0) - coalesce(old_revenue, 0))::DECIMAL(31, 2) AS difference
FROM earlier FULL JOIN later USING (product_line)
