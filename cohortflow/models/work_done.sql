SELECT user_id,
    (SELECT count(DISTINCT task_id) FROM project_tasks_complete t WHERE t.user_id = s.user_id)
        AS tasks,
    count(DISTINCT quiz_id) AS quizzes,
    count(DISTINCT landed_at::DATE) FILTER (landed_at >= TIMESTAMP '2023-12-19') AS recent_days
FROM students s LEFT JOIN quiz_scores USING (user_id)
GROUP BY s.user_id
