WITH RECURSIVE below (employee_number, outcome, top_employee_number, depth) AS (
    SELECT employee_number, if(reports_to IS NULL, 'rooted', 'broken'), employee_number, 0
    FROM shop_employees
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_number FROM shop_employees)
    UNION ALL
    SELECT e.employee_number, outcome, top_employee_number, depth + 1
    FROM below JOIN shop_employees e ON e.reports_to = below.employee_number
)
SELECT employee_number, coalesce(outcome, 'loop') AS outcome, top_employee_number, depth
FROM shop_employees LEFT JOIN below USING (employee_number)
