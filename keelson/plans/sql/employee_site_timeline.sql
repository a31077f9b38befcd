SELECT e.emp_id, s.site_code, greatest(e.start_date, s.start_date) AS valid_from, least(e.end_date, s.end_date) AS valid_to,
       e.first_name, e.last_name, e.is_contractor, s.job_title, s.weekly_hours, s.manager_id
FROM scd2_history e JOIN scd2_history_two_column_key s ON s.emp_id = e.emp_id
WHERE NOT (e.is_current AND e.delete_flag)
  AND greatest(e.start_date, s.start_date) < coalesce(least(e.end_date, s.end_date), DATE '9999-12-31')
