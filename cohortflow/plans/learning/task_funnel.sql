-- uses: course_tasks
WITH stops AS (
    SELECT user_id, project_id, max(step_no) AS step_no
    FROM project_tasks_complete JOIN course_tasks USING (task_id)
    GROUP BY user_id, project_id
)
SELECT task_id, project_id, step_no,
    (SELECT count(DISTINCT user_id) FROM project_tasks_complete t WHERE t.task_id = c.task_id)
        AS completed,
    (SELECT count(*) FROM stops s WHERE s.project_id = c.project_id AND s.step_no = c.step_no)
        AS stopped_here,
    (SELECT count(*) FROM stops s WHERE s.project_id = c.project_id AND s.step_no >= c.step_no)
        AS reached
FROM course_tasks c
