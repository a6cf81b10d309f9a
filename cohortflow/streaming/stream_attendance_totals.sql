SELECT session_date, coalesce(project, '---') AS project, count(*) AS listed,
    count(*) FILTER (is_here) AS present, count(*) FILTER (seen_instructor) AS seen,
    count(*) FILTER (updated_tasks) AS updated
FROM (SELECT DISTINCT * FROM filled_checklists)
GROUP BY ALL
