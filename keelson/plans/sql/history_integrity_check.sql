WITH h AS (SELECT *, row_number() OVER () AS rid FROM emp_history)
SELECT DISTINCT emp_id, rule FROM (
  SELECT emp_id, 'multiple_live' AS rule FROM emp_history WHERE is_current AND NOT delete_flag GROUP BY emp_id HAVING count(*) > 1
  UNION ALL
  SELECT a.emp_id, 'overlap' FROM h a JOIN h b ON a.emp_id = b.emp_id AND a.rid <> b.rid
    AND a.start_date < coalesce(b.end_date, DATE '9999-12-31') AND b.start_date < coalesce(a.end_date, DATE '9999-12-31')
    AND coalesce(a.end_date, DATE '9999-12-31') > a.start_date AND coalesce(b.end_date, DATE '9999-12-31') > b.start_date
  UNION ALL
  SELECT emp_id, 'end_before_start' FROM emp_history WHERE end_date < start_date
  UNION ALL
  SELECT emp_id, 'current_with_end' FROM emp_history WHERE (is_current AND end_date IS NOT NULL) OR (NOT is_current AND end_date IS NULL)
  UNION ALL
  SELECT emp_id, 'current_deleted' FROM emp_history WHERE is_current AND delete_flag
  UNION ALL
  SELECT emp_id, 'bad_hash' FROM emp_history
  WHERE row_hash IS DISTINCT FROM sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR))
)
