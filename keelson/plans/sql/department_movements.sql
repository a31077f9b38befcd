WITH snaps AS (
  SELECT * FROM (SELECT DISTINCT * FROM emp_snapshots WHERE emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY snapshot_date, emp_id ORDER BY extracted_at DESC) = 1
),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT snapshot_date AS d FROM emp_snapshots)),
events AS (
  SELECT dates.d AS run_date, c.dept_code, 'joined' AS k
  FROM dates JOIN snaps c ON c.snapshot_date = dates.d
  WHERE dates.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snaps o WHERE o.snapshot_date = dates.p AND o.emp_id = c.emp_id)
  UNION ALL
  SELECT dates.d, o.dept_code, 'left'
  FROM dates JOIN snaps o ON o.snapshot_date = dates.p
  WHERE NOT EXISTS (SELECT 1 FROM snaps c WHERE c.snapshot_date = dates.d AND c.emp_id = o.emp_id)
  UNION ALL
  SELECT dates.d, c.dept_code, 'moved_in'
  FROM dates JOIN snaps c ON c.snapshot_date = dates.d JOIN snaps o ON o.snapshot_date = dates.p AND o.emp_id = c.emp_id
  WHERE o.dept_code IS DISTINCT FROM c.dept_code
  UNION ALL
  SELECT dates.d, o.dept_code, 'moved_out'
  FROM dates JOIN snaps c ON c.snapshot_date = dates.d JOIN snaps o ON o.snapshot_date = dates.p AND o.emp_id = c.emp_id
  WHERE o.dept_code IS DISTINCT FROM c.dept_code
)
SELECT run_date, dept_code,
       count(*) FILTER (WHERE k = 'joined') AS joined, count(*) FILTER (WHERE k = 'left') AS "left",
       count(*) FILTER (WHERE k = 'moved_in') AS moved_in, count(*) FILTER (WHERE k = 'moved_out') AS moved_out
FROM events GROUP BY run_date, dept_code
