-- uses: eligible_students
WITH last_seen AS (
    SELECT user_id, email, start_date_iso,
        (
            SELECT max(timestamp_completed) FROM project_tasks_complete t
            WHERE t.user_id = e.user_id AND timestamp_completed < TIMESTAMP '2024-01-16'
        ) AS last_task_at,
        (
            SELECT max(landed_at) FROM quiz_scores q
            WHERE q.user_id = e.user_id AND landed_at < TIMESTAMP '2024-01-16'
        ) AS last_quiz_at
    FROM eligible_students e
)
SELECT user_id, email, last_task_at, last_quiz_at,
    (DATE '2024-01-16' - greatest(last_task_at, last_quiz_at, start_date_iso)::DATE)::INT
        AS idle_days
FROM last_seen
WHERE idle_days >= 14
