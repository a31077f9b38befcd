WITH marks AS (SELECT DISTINCT emp_id, start_date AS gone FROM emp_history WHERE delete_flag AND end_date IS NULL),
others AS (
  SELECT * FROM emp_history WHERE NOT (delete_flag AND end_date IS NULL)
  QUALIFY row_number() OVER (
    PARTITION BY emp_id, start_date
    ORDER BY end_date DESC NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, address NULLS FIRST, phone_number NULLS FIRST,
      is_contractor NULLS FIRST, row_hash NULLS FIRST, is_current NULLS FIRST, delete_flag NULLS FIRST) = 1
),
ends AS (
  SELECT o.*, least(end_date,
    (SELECT min(n.start_date) FROM others n WHERE n.emp_id = o.emp_id AND n.start_date > o.start_date),
    (SELECT min(gone) FROM marks m WHERE m.emp_id = o.emp_id AND gone > o.start_date)) AS ends_on
  FROM others o
)
SELECT emp_id, first_name, last_name, address, phone_number, is_contractor,
  sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS row_hash,
  start_date, ends_on AS end_date, ends_on IS NULL AS is_current,
  coalesce((emp_id, ends_on) IN (SELECT (emp_id, gone) FROM marks) OR (ends_on = end_date AND delete_flag), false) AS delete_flag
FROM ends WHERE ends_on IS NULL OR ends_on > start_date
