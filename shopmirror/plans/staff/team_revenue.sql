WITH RECURSIVE teams (head, member) AS (
    SELECT employee_number, employee_number FROM shop_employees
    UNION
    SELECT head, employee_number FROM teams JOIN shop_employees ON reports_to = member
), earned AS (
    SELECT sales_rep_employee_number AS member,
           sum(quantity_ordered * price_each::DECIMAL(21, 2))::DECIMAL(31, 2) AS revenue
    FROM shop_orderdetails
    JOIN shop_orders USING (order_number)
    JOIN shop_customers USING (customer_number)
    WHERE status = 'Shipped' AND year(order_date) = 2005
    GROUP BY 1
)
SELECT head AS employee_number,
       coalesce(sum(revenue) FILTER (member = head), 0)::DECIMAL(31, 2) AS own_revenue,
       count(*) AS team_size,
       coalesce(sum(revenue), 0)::DECIMAL(31, 2) AS team_revenue
FROM teams LEFT JOIN earned USING (member)
GROUP BY head
