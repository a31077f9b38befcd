WITH snaps AS (
  SELECT *, sha256(concat_ws('||', emp_id, first_name, last_name, address, phone_number, is_contractor::VARCHAR)) AS fp
  FROM (SELECT DISTINCT * FROM emp_snapshots WHERE emp_id IS NOT NULL)
  QUALIFY rank() OVER (PARTITION BY snapshot_date, emp_id ORDER BY extracted_at DESC) = 1
),
dates AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM (SELECT DISTINCT snapshot_date AS d FROM emp_snapshots)),
nmax AS (SELECT max(i) AS n FROM dates),
recs AS (SELECT s.*, d.i FROM snaps s JOIN dates d ON d.d = s.snapshot_date),
marked AS (SELECT *, lag(i) OVER k AS pi, lag(fp) OVER k AS p_fp, lead(i) OVER k AS ni FROM recs WINDOW k AS (PARTITION BY emp_id ORDER BY i)),
grp AS (SELECT *, sum(CASE WHEN coalesce(pi = i - 1 AND p_fp = fp, false) THEN 0 ELSE 1 END) OVER (PARTITION BY emp_id ORDER BY i) AS v FROM marked),
spans AS (SELECT emp_id, v, min(i) AS first_i, max(i) AS last_i FROM grp GROUP BY emp_id, v)
SELECT f.emp_id, f.first_name, f.last_name, f.address, f.phone_number, f.is_contractor, f.fp AS row_hash, f.snapshot_date AS start_date,
       CASE WHEN s.last_i < n THEN (SELECT d FROM dates WHERE dates.i = s.last_i + 1) END AS end_date,
       s.last_i >= n AS is_current,
       s.last_i < n AND (l.ni IS NULL OR l.ni > s.last_i + 1) AS delete_flag
FROM spans s JOIN grp f ON f.emp_id = s.emp_id AND f.i = s.first_i
JOIN grp l ON l.emp_id = s.emp_id AND l.i = s.last_i CROSS JOIN nmax
