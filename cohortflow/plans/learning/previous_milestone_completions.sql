-- uses: furthest_task
SELECT t.user_id, t.task_id, c.project AS project_name, c.milestone_idx, count(*) AS ticks,
    min(timestamp_completed) AS first_completed
FROM project_tasks_complete t
JOIN course_tasks c USING (task_id)
JOIN furthest_task f ON f.user_id = t.user_id AND c.milestone_idx = f.milestone_idx::BIGINT - 1
GROUP BY ALL
