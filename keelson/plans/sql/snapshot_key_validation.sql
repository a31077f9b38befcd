WITH conflict AS (
  SELECT snapshot_date, emp_id FROM (SELECT DISTINCT * FROM emp_snapshots WHERE emp_id IS NOT NULL)
  GROUP BY ALL HAVING count(*) > 1
)
SELECT *, 'null_key' AS reason FROM emp_snapshots WHERE emp_id IS NULL
UNION ALL
SELECT s.*, 'conflict' AS reason FROM emp_snapshots s JOIN conflict c USING (snapshot_date, emp_id)
