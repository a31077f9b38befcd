WITH versions AS (SELECT emp_id, start_date, end_date, row_hash, first_name, last_name FROM scd2_history WHERE NOT (is_current AND delete_flag)),
asked AS (SELECT emp_id AS id, snapshot_date AS d FROM emp_assignments UNION SELECT manager_id, snapshot_date FROM emp_assignments),
valid AS (
  SELECT id, d, start_date, first_name, last_name FROM asked
  JOIN versions v ON v.emp_id = id AND start_date <= d AND (end_date IS NULL OR end_date > d)
  QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY start_date DESC, row_hash) = 1
)
SELECT a.snapshot_date, a.emp_id, a.site_code, a.job_title, a.weekly_hours, a.manager_id,
  e.start_date AS employee_start_date, e.first_name AS employee_first_name, e.last_name AS employee_last_name,
  m.start_date AS manager_start_date, m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM emp_assignments a
LEFT JOIN valid e ON e.id = a.emp_id AND e.d = a.snapshot_date
LEFT JOIN valid m ON m.id = a.manager_id AND m.d = a.snapshot_date
