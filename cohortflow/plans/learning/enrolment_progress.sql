-- uses: course_tasks
WITH enrolments AS (
    SELECT user_id, project_id, coalesce(bool_or(active), false) AS is_active
    FROM user_projects
    WHERE project_id IN (SELECT id FROM projects)
    GROUP BY user_id, project_id
),
done AS (
    SELECT user_id, task_id, true AS is_done, bool_or(verified) AS verified
    FROM project_tasks_complete
    GROUP BY user_id, task_id
),
tasks AS (
    SELECT *, max(step_no) FILTER (is_done) OVER (PARTITION BY user_id, project_id) AS last_step
    FROM enrolments
    LEFT JOIN course_tasks USING (project_id)
    LEFT JOIN done USING (user_id, task_id)
)
SELECT user_id, project_id, is_active, count(task_id) AS tasks_total, count(is_done) AS tasks_done,
    count(*) FILTER (verified) AS tasks_verified,
    count(*) FILTER (is_done IS NULL AND step_no < last_step) AS tasks_skipped,
    tasks_done / nullif(tasks_total, 0) AS share_done
FROM tasks
GROUP BY user_id, project_id, is_active
