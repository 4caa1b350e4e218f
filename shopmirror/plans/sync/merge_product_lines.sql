SELECT *,
       CASE
           WHEN product_line NOT IN (SELECT product_line FROM snap_product_lines) THEN 'insert'
           WHEN product_line IN (
               SELECT product_line FROM (FROM shop_product_lines EXCEPT FROM snap_product_lines)
           ) THEN 'update'
           ELSE 'unchanged'
       END AS change_type
FROM shop_product_lines
