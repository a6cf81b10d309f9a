-- uses: course_tasks
WITH firsts AS (
    SELECT user_id, task_id, course_no, min(timestamp_completed) AS completed_at
    FROM project_tasks_complete JOIN course_tasks USING (task_id)
    GROUP BY ALL
)
SELECT user_id, month::DATE AS cutoff, count(*) AS tasks_done,
    count(*) FILTER (completed_at >= month - INTERVAL 1 MONTH) AS tasks_new,
    arg_max(task_id, course_no) AS task_id
FROM generate_series(DATE '2023-02-01', DATE '2024-01-01', INTERVAL 1 MONTH) months (month)
JOIN firsts ON completed_at < month
GROUP BY user_id, month
