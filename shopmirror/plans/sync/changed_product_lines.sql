SELECT product_line, text_description, html_description, image FROM shop_product_lines
EXCEPT
SELECT product_line, text_description, html_description, image FROM snap_product_lines
