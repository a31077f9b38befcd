WITH RECURSIVE links AS (
  SELECT DISTINCT snapshot_date, emp_id, manager_id FROM emp_assignments WHERE emp_id <> manager_id
),
chains AS (
  SELECT snapshot_date, emp_id, manager_id, 1 AS level, [emp_id, manager_id] AS members FROM links
  UNION ALL
  SELECT c.snapshot_date, c.emp_id, l.manager_id, c.level + 1, list_append(c.members, l.manager_id)
  FROM chains c JOIN links l ON l.snapshot_date = c.snapshot_date AND l.emp_id = c.manager_id
  WHERE NOT list_contains(c.members, l.manager_id)
)
SELECT snapshot_date, emp_id, manager_id, min(level) AS level FROM chains GROUP BY ALL
