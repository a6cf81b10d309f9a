-- uses: course_tasks
SELECT 'student_without_user' AS check_name, count(*) AS rows_checked,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM users)) AS rows_failed
FROM students
UNION ALL
SELECT 'enrolled_without_start', count(*),
    count(*) FILTER (status = 'enrolled' AND start_date_iso IS NULL)
FROM students
UNION ALL
SELECT 'unknown_project', count(*), count(*) FILTER (project_id NOT IN (SELECT id FROM projects))
FROM user_projects
UNION ALL
SELECT 'several_active', count(*),
    count(*) FILTER (e.active AND EXISTS (
        FROM user_projects o
        WHERE o.active AND o.user_id = e.user_id AND o.project_id <> e.project_id
    ))
FROM user_projects e
UNION ALL
SELECT 'unknown_task', count(*), count(*) FILTER (task_id NOT IN (SELECT task_id FROM course_tasks))
FROM project_tasks_complete
UNION ALL
SELECT 'repeated_tick', count(*), count(*) - count(DISTINCT (user_id, task_id))
FROM project_tasks_complete
UNION ALL
SELECT 'unknown_user', count(*),
    count(*) FILTER (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users))
FROM quiz_scores
UNION ALL
SELECT 'quiz_without_lesson', count(*),
    count(*) FILTER (NOT EXISTS (FROM lessons l WHERE l.quiz_id = q.quiz_id))
FROM quiz_scores q
UNION ALL
SELECT 'time_reversed', count(*), count(*) FILTER (submitted_at < landed_at)
FROM quiz_scores
