SELECT emp_id, changed_on, c.attribute, c.old_value, c.new_value
FROM (
  SELECT o.emp_id, o.end_date AS changed_on, unnest([
    {'attribute': 'first_name', 'old_value': o.first_name::VARCHAR, 'new_value': n.first_name::VARCHAR},
    {'attribute': 'last_name', 'old_value': o.last_name::VARCHAR, 'new_value': n.last_name::VARCHAR},
    {'attribute': 'address', 'old_value': o.address::VARCHAR, 'new_value': n.address::VARCHAR},
    {'attribute': 'phone_number', 'old_value': o.phone_number::VARCHAR, 'new_value': n.phone_number::VARCHAR},
    {'attribute': 'is_contractor', 'old_value': o.is_contractor::VARCHAR, 'new_value': n.is_contractor::VARCHAR}
  ]) AS c
  FROM scd2_history o JOIN scd2_history n ON n.emp_id = o.emp_id AND n.start_date = o.end_date
  WHERE NOT o.delete_flag
)
WHERE c.old_value IS DISTINCT FROM c.new_value
