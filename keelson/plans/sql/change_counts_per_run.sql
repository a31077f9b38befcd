WITH snaps AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY snapshot_date, emp_id ORDER BY extracted_at DESC) = 1
),
dates AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM (SELECT DISTINCT snapshot_date AS d FROM emp_snapshots)),
nmax AS (SELECT max(i) AS n FROM dates),
recs AS (
  SELECT emp_id, first_name, last_name, address, phone_number, is_contractor, row_hash AS fp, start_date AS sd, 0 AS i
  FROM emp_history WHERE is_current AND NOT delete_flag
  UNION ALL
  SELECT s.emp_id, s.first_name, s.last_name, s.address, s.phone_number, s.is_contractor, s.fp, s.snapshot_date, d.i
  FROM snaps s JOIN dates d ON d.d = s.snapshot_date
),
marked AS (
  SELECT *, lag(i) OVER k AS pi, lead(i) OVER k AS ni,
         lag(fp) OVER k AS p_fp, lag(first_name) OVER k AS p_first_name, lag(last_name) OVER k AS p_last_name,
         lag(address) OVER k AS p_address, lag(phone_number) OVER k AS p_phone_number, lag(is_contractor) OVER k AS p_is_contractor
  FROM recs WINDOW k AS (PARTITION BY emp_id ORDER BY i)
),
grp AS (
  SELECT *, sum(CASE WHEN coalesce(pi = i - 1 AND p_fp = fp, false) THEN 0 ELSE 1 END) OVER (PARTITION BY emp_id ORDER BY i) AS v
  FROM marked
),
spans AS (SELECT emp_id, v, min(i) AS first_i, max(i) AS last_i FROM grp GROUP BY emp_id, v),
versions AS (
  SELECT f.emp_id, f.first_name, f.last_name, f.address, f.phone_number, f.is_contractor, f.fp AS row_hash, f.sd AS start_date,
         s.v, s.first_i, s.last_i, l.ni, f.pi AS first_pi,
         CASE WHEN s.last_i < nmax.n THEN (SELECT d FROM dates WHERE dates.i = s.last_i + 1) END AS end_date,
         s.last_i < nmax.n AND (l.ni IS NULL OR l.ni > s.last_i + 1) AS gone
  FROM spans s JOIN grp f ON f.emp_id = s.emp_id AND f.i = s.first_i
  JOIN grp l ON l.emp_id = s.emp_id AND l.i = s.last_i
  CROSS JOIN nmax
),
history AS (
  SELECT emp_id, first_name, last_name, address, phone_number, is_contractor, row_hash, start_date, end_date,
         end_date IS NULL AS is_current, gone AS delete_flag
  FROM versions
  UNION ALL
  SELECT * FROM emp_history WHERE NOT (is_current AND NOT delete_flag)
)
, changes AS (
  SELECT emp_id, first_name, last_name, address, phone_number, is_contractor, row_hash, false AS delete_flag, 'new' AS change_type,
         (SELECT d FROM dates WHERE dates.i = first_i) AS run_date
  FROM versions WHERE first_i >= 1
  UNION ALL
  SELECT p.emp_id, p.first_name, p.last_name, p.address, p.phone_number, p.is_contractor, p.row_hash, false, 'old',
         (SELECT d FROM dates WHERE dates.i = c.first_i)
  FROM versions c JOIN versions p ON p.emp_id = c.emp_id AND p.v = c.v - 1
  WHERE c.first_i >= 1 AND c.first_pi = c.first_i - 1
  UNION ALL
  SELECT emp_id, first_name, last_name, address, phone_number, is_contractor, row_hash, true, 'delete', end_date
  FROM versions WHERE gone
)
, per AS (
  SELECT run_date,
         count(*) FILTER (WHERE change_type = 'new') AS n_new,
         count(*) FILTER (WHERE change_type = 'old') AS updated,
         count(*) FILTER (WHERE change_type = 'delete') AS deleted
  FROM changes GROUP BY run_date
),
keys AS (SELECT snapshot_date AS run_date, count(*) AS n FROM snaps GROUP BY 1)
SELECT d.d AS run_date, coalesce(n_new, 0) - coalesce(updated, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(deleted, 0) AS deleted, coalesce(k.n, 0) - coalesce(n_new, 0) AS unchanged
FROM dates d LEFT JOIN per ON per.run_date = d.d LEFT JOIN keys k ON k.run_date = d.d
