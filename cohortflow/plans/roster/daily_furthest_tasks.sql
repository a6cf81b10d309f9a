-- uses: daily_members, course_tasks
SELECT as_of, user_id, project_idx, milestone, milestone_idx, task, task_idx,
    count(DISTINCT project) OVER (PARTITION BY as_of, user_id) AS projects_touched
FROM daily_members
JOIN project_tasks_complete USING (user_id)
JOIN course_tasks USING (task_id)
WHERE timestamp_completed IS NULL OR timestamp_completed < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, user_id ORDER BY course_no DESC) = 1
