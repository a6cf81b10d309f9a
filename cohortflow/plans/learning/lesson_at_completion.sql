WITH firsts AS (
    SELECT user_id, task_id, min(timestamp_completed) AS completed_at
    FROM project_tasks_complete
    WHERE timestamp_completed IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, q.quiz_id, q.submitted_at,
    (SELECT min(idx) FROM lessons l WHERE l.quiz_id = q.quiz_id) AS lesson_idx
FROM firsts f LEFT JOIN quiz_scores q ON q.user_id = f.user_id AND q.submitted_at <= completed_at
QUALIFY row_number() OVER (
    PARTITION BY f.user_id, task_id ORDER BY q.submitted_at DESC, q.quiz_id DESC
) = 1
