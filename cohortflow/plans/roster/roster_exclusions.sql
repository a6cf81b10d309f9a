-- uses: current_projects
SELECT coalesce(u.user_id, s.user_id) AS user_id,
    CASE
        WHEN u.user_id IS NULL THEN 'no_account'
        WHEN s.user_id IS NULL THEN 'not_a_student'
        WHEN status IS DISTINCT FROM 'enrolled' THEN 'not_enrolled'
        WHEN start_date_iso IS NULL THEN 'no_start'
        WHEN start_date_iso::DATE = DATE '2024-01-16' THEN 'starts_today'
        WHEN start_date_iso::DATE > DATE '2024-01-16' THEN 'starts_later'
        WHEN last_name = 'Student' THEN 'placeholder'
        WHEN start_date = 'None' THEN 'no_cohort'
        WHEN p.user_id IS NULL THEN 'no_active_project'
    END AS reason
FROM users u
FULL JOIN students s ON s.user_id = u.user_id
LEFT JOIN current_projects p ON p.user_id = u.user_id
WHERE reason IS NOT NULL
