-- uses: course_tasks
SELECT user_id, task_id, project AS project_name, milestone, milestone_idx, task, task_idx,
    timestamp_completed, verified
FROM project_tasks_complete t JOIN course_tasks c USING (task_id)
WHERE EXISTS (FROM user_projects e WHERE e.user_id = t.user_id AND e.project_id = c.project_id)
