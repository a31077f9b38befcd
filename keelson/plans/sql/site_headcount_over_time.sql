SELECT site_code, min(day) AS valid_from, CASE WHEN max(day) < any_value(last_day) THEN max(next_day) END AS valid_to,
       headcount, contractors, weekly_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY day)
            - row_number() OVER (PARTITION BY site_code, headcount, contractors, weekly_hours ORDER BY day) AS island
    FROM (
        SELECT site_code, day, next_day, last_day, count(emp_id)::BIGINT AS headcount, count(*) FILTER (contractor)::BIGINT AS contractors,
               coalesce(sum(hours), 0)::BIGINT AS weekly_hours
        FROM (
            SELECT d.site_code, d.day, d.next_day, d.last_day, t.emp_id, bool_or(coalesce(t.is_contractor, false)) AS contractor, max(coalesce(t.weekly_hours, 0)) AS hours
            FROM (
                SELECT site_code, day, lead(day) OVER (PARTITION BY site_code ORDER BY day) AS next_day, max(day) OVER (PARTITION BY site_code) AS last_day
                FROM (SELECT site_code, valid_from AS day FROM employee_site_timeline
                      UNION SELECT site_code, valid_to FROM employee_site_timeline WHERE valid_to IS NOT NULL)
            ) d
            LEFT JOIN employee_site_timeline t ON t.site_code = d.site_code AND t.valid_from <= d.day AND (t.valid_to > d.day OR t.valid_to IS NULL)
            GROUP BY ALL
        )
        GROUP BY ALL
    )
)
GROUP BY site_code, headcount, contractors, weekly_hours, island
HAVING headcount > 0
