SELECT employee_number,
       replace(email, 'oldshop.example', 'shop.example') AS new_email,
       coalesce(len(string_split(email, 'oldshop.example')) - 1, 0)::INT AS replacements
FROM shop_employees
