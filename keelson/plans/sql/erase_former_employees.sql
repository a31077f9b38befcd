WITH staying AS (SELECT DISTINCT emp_id AS id FROM emp_snapshots WHERE snapshot_date >= DATE '2024-05-01' AND emp_id IS NOT NULL),
held AS (
  SELECT 'emp_history' AS table_name, emp_id, NULL::BIGINT AS manager_id FROM emp_history
  UNION ALL SELECT 'emp_snapshots', emp_id, NULL FROM emp_snapshots
  UNION ALL SELECT 'emp_assignments', emp_id, CASE WHEN manager_id IN (FROM staying) THEN manager_id END FROM emp_assignments
)
SELECT table_name, emp_id, manager_id, count(*) AS row_count FROM held
WHERE emp_id IS NULL OR emp_id IN (FROM staying) GROUP BY ALL
