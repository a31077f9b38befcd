SELECT * FROM emp_history
WHERE start_date <= DATE '2023-06-15' AND (end_date IS NULL OR DATE '2023-06-15' < end_date)
