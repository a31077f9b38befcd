SELECT * FROM emp_history WHERE is_current AND NOT delete_flag
