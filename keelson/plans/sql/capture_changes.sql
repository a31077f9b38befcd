WITH snap AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE snapshot_date = DATE '2024-01-01' AND emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1
),
live AS (SELECT * FROM emp_history WHERE is_current AND NOT delete_flag)
SELECT l.emp_id, l.first_name, l.last_name, l.address, l.phone_number, l.is_contractor, l.row_hash, false AS delete_flag, 'old' AS change_type
FROM live l JOIN snap s USING (emp_id) WHERE l.row_hash <> s.fp
UNION ALL
SELECT s.emp_id, s.first_name, s.last_name, s.address, s.phone_number, s.is_contractor, s.fp, false, 'new'
FROM snap s LEFT JOIN live l USING (emp_id) WHERE l.emp_id IS NULL OR l.row_hash <> s.fp
UNION ALL
SELECT l.emp_id, l.first_name, l.last_name, l.address, l.phone_number, l.is_contractor, l.row_hash, true, 'delete'
FROM live l WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.emp_id = l.emp_id)
