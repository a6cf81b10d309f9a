-- uses: course_tasks
SELECT user_id, task_id, project AS task_project, project_idx, milestone, milestone_idx,
    task, task_idx, count(DISTINCT project) OVER (PARTITION BY user_id) AS projects_touched
FROM project_tasks_complete JOIN course_tasks USING (task_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY course_no DESC) = 1
