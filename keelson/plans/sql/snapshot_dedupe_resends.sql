SELECT DISTINCT * FROM emp_snapshots
