SELECT *, CAST(floor(epoch(extracted_at - CAST(snapshot_date AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM emp_snapshots
WHERE extracted_at >= CAST(snapshot_date AS TIMESTAMP) + INTERVAL 1 DAY
