WITH snap AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE snapshot_date = DATE '2024-01-01' AND emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1
),
live AS (SELECT * FROM emp_history WHERE is_current AND NOT delete_flag)
, markers AS (SELECT emp_id, row_hash FROM live l WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.emp_id = l.emp_id))
SELECT h.emp_id, h.first_name, h.last_name, h.address, h.phone_number, h.is_contractor, h.row_hash, h.start_date,
       CASE WHEN m.emp_id IS NOT NULL AND h.is_current THEN DATE '2024-01-01' ELSE h.end_date END AS end_date,
       CASE WHEN m.emp_id IS NOT NULL AND h.is_current THEN false ELSE h.is_current END AS is_current,
       CASE WHEN m.emp_id IS NOT NULL AND h.is_current THEN true ELSE h.delete_flag END AS delete_flag
FROM emp_history h LEFT JOIN markers m ON m.emp_id = h.emp_id AND m.row_hash = h.row_hash
