-- uses: course_tasks
SELECT user_id, task_id, project_idx, milestone_idx, task_idx,
    count(DISTINCT task_id) OVER (PARTITION BY user_id) AS tasks_done
FROM project_tasks_complete JOIN course_tasks USING (task_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY course_no DESC) = 1
