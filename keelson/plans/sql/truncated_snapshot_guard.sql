WITH dates AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
               FROM (SELECT DISTINCT snapshot_date FROM emp_snapshots)),
keys AS (SELECT DISTINCT snapshot_date, emp_id FROM emp_snapshots WHERE emp_id IS NOT NULL),
per AS (
  SELECT d, p,
    (SELECT count(*) FROM keys k WHERE k.snapshot_date = p) AS n_prev,
    (SELECT count(*) FROM keys k WHERE k.snapshot_date = d) AS n_now,
    (SELECT count(*) FROM keys k WHERE k.snapshot_date = p
       AND NOT EXISTS (SELECT 1 FROM keys k2 WHERE k2.snapshot_date = d AND k2.emp_id = k.emp_id)) AS lost
  FROM dates WHERE p IS NOT NULL)
SELECT d AS run_date,
       CASE WHEN n_prev > 0 THEN lost::DOUBLE / n_prev END AS missing_share,
       n_now = 0 OR coalesce(lost::DOUBLE / nullif(n_prev, 0) > 0.2, false) AS blocked
FROM per
