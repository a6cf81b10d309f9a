-- uses: course_tasks
WITH enrolments AS (
    SELECT DISTINCT user_id, project_id, (
        SELECT coalesce(max(step_no), 0)
        FROM project_tasks_complete t JOIN course_tasks c USING (task_id)
        WHERE t.user_id = e.user_id AND c.project_id = e.project_id
    ) AS last_step
    FROM user_projects e
    WHERE active AND project_id IN (SELECT project_id FROM course_tasks)
)
SELECT user_id, e.project_id, l.task_id AS last_task_id, n.task_id AS next_task_id,
    CASE
        WHEN last_step = 0 THEN 'not_started'
        WHEN n.task_id IS NULL THEN 'project_finished'
        WHEN l.milestone_id = n.milestone_id THEN 'same_milestone'
        ELSE 'next_milestone'
    END AS stage
FROM enrolments e
LEFT JOIN course_tasks l ON l.project_id = e.project_id AND l.step_no = last_step
LEFT JOIN course_tasks n ON n.project_id = e.project_id AND n.step_no = last_step + 1
