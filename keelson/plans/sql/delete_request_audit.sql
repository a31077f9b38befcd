WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS key
  FROM delete_keys
),
per_file AS (
  SELECT file_name, max(received_at) AS received_at, count(*) AS lines, count(*) FILTER (WHERE key IS NULL) AS invalid_lines,
         count(DISTINCT key) AS valid_keys
  FROM k GROUP BY file_name
),
matched AS (
  SELECT p.file_name, count(*) AS matched_rows
  FROM (SELECT DISTINCT file_name, key FROM k WHERE key IS NOT NULL) p JOIN staff_table s ON s.id = p.key
  GROUP BY p.file_name
)
SELECT f.file_name, f.received_at, f.lines, f.invalid_lines, f.valid_keys, coalesce(m.matched_rows, 0) AS matched_rows
FROM per_file f LEFT JOIN matched m USING (file_name)
