WITH snap AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE snapshot_date = DATE '2024-01-01' AND emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1
),
live AS (SELECT * FROM emp_history WHERE is_current AND NOT delete_flag)
, closing AS (
  SELECT l.emp_id, l.row_hash, s.emp_id IS NULL AS gone FROM live l LEFT JOIN snap s USING (emp_id)
  WHERE s.emp_id IS NULL OR l.row_hash <> s.fp)
SELECT h.emp_id, h.first_name, h.last_name, h.address, h.phone_number, h.is_contractor, h.row_hash, h.start_date,
       CASE WHEN c.emp_id IS NOT NULL THEN DATE '2024-01-01' ELSE h.end_date END AS end_date,
       CASE WHEN c.emp_id IS NOT NULL THEN false ELSE h.is_current END AS is_current,
       CASE WHEN c.gone THEN true ELSE h.delete_flag END AS delete_flag
FROM emp_history h LEFT JOIN closing c ON c.emp_id = h.emp_id AND c.row_hash = h.row_hash AND h.is_current AND NOT h.delete_flag
UNION ALL
SELECT s.emp_id, s.first_name, s.last_name, s.address, s.phone_number, s.is_contractor, s.fp, DATE '2024-01-01', NULL, true, false
FROM snap s LEFT JOIN live l USING (emp_id) WHERE l.emp_id IS NULL OR l.row_hash <> s.fp
