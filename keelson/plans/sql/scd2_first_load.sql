SELECT emp_id, first_name, last_name, address, phone_number, is_contractor,
       sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS row_hash,
       DATE '2024-01-01' AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_current, false AS delete_flag
FROM (SELECT DISTINCT * FROM emp_snapshots WHERE snapshot_date = DATE '2024-01-01' AND emp_id IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY emp_id ORDER BY extracted_at DESC) = 1
