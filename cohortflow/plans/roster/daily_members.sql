-- uses: current_projects
SELECT day::DATE AS as_of, user_id, project_name
FROM generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-01-21', INTERVAL 1 DAY) days (day)
JOIN students ON start_date_iso < day
JOIN users USING (user_id)
JOIN current_projects USING (user_id)
WHERE status = 'enrolled'
    AND last_name IS DISTINCT FROM 'Student'
    AND start_date IS DISTINCT FROM 'None'
