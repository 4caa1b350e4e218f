SELECT side, order_number, product_code,
       count(*) AS row_count,
       count(DISTINCT (quantity_ordered, price_each, order_line_number)) AS version_count
FROM (
    SELECT 'source' AS side, * FROM shop_orderdetails
    UNION ALL BY NAME
    SELECT 'target' AS side, * FROM snap_orderdetails
)
GROUP BY 1, 2, 3
HAVING count(*) > 1
