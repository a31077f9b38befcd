WITH snaps AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY snapshot_date, emp_id ORDER BY extracted_at DESC) = 1
),
dates AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
          FROM (SELECT DISTINCT snapshot_date FROM emp_snapshots))
SELECT c.snapshot_date AS run_date, c.emp_id, c.fp AS row_hash
FROM snaps c JOIN dates ON c.snapshot_date = dates.d
JOIN snaps o ON o.emp_id = c.emp_id AND o.snapshot_date = dates.p
WHERE o.fp = c.fp AND NOT (o.first_name IS NOT DISTINCT FROM c.first_name AND o.last_name IS NOT DISTINCT FROM c.last_name
  AND o.address IS NOT DISTINCT FROM c.address AND o.phone_number IS NOT DISTINCT FROM c.phone_number
  AND o.is_contractor IS NOT DISTINCT FROM c.is_contractor)
