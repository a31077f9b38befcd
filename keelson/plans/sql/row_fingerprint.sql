SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS row_hash
FROM emp_snapshots
