WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS key
  FROM delete_keys
)
SELECT key AS id, count(*) AS lines FROM k WHERE key IS NOT NULL GROUP BY key
