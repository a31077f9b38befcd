WITH snap AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE snapshot_date = DATE '2024-01-01' AND emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1
),
live AS (SELECT * FROM emp_history WHERE is_current AND NOT delete_flag)
SELECT s.emp_id, s.first_name AS new_first_name, s.last_name AS new_last_name, s.address AS new_address,
       s.phone_number AS new_phone_number, s.is_contractor AS new_is_contractor, s.fp AS new_row_hash,
       l.first_name AS old_first_name, l.last_name AS old_last_name, l.address AS old_address,
       l.phone_number AS old_phone_number, l.is_contractor AS old_is_contractor, l.row_hash AS old_row_hash
FROM snap s LEFT JOIN live l USING (emp_id) WHERE l.emp_id IS NULL OR l.row_hash <> s.fp
