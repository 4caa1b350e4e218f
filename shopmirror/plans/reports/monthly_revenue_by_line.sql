WITH monthly AS (
    SELECT product_line,
           date_trunc('month', order_date)::DATE AS order_month,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
    FROM shop_orderdetails
    JOIN shop_orders USING (order_number)
    JOIN shop_products USING (product_code)
    JOIN shop_product_lines USING (product_line)
    WHERE status = 'Shipped' AND order_date IS NOT NULL
      AND quantity_ordered IS NOT NULL AND price_each IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_line, order_month, revenue,
       (SELECT sum(other.revenue)::DECIMAL(31, 2)
        FROM monthly other
        WHERE other.product_line = monthly.product_line
          AND year(other.order_month) = year(monthly.order_month)
          AND other.order_month <= monthly.order_month) AS year_to_date,
       (SELECT other.revenue
        FROM monthly other
        WHERE other.product_line = monthly.product_line
          AND other.order_month = monthly.order_month - INTERVAL 1 YEAR) AS prior_year_revenue
FROM monthly
