-- uses: student_roster, daily_furthest_tasks
WITH earlier AS (
    SELECT user_id, milestone, task,
        CASE
            WHEN f.task IS NULL THEN 'No task completed'
            WHEN EXISTS (
                FROM course_tasks c WHERE c.project = project_name AND c.task = f.task AND c.closes
            ) THEN 'Milestone Finished'
            WHEN milestone_idx = 0 AND projects_touched > 1 THEN 'Second Project'
            WHEN milestone_idx = 0 THEN 'First Project, First Milestone'
            WHEN NOT EXISTS (
                FROM course_tasks c WHERE c.project = project_name AND c.task = f.task
            ) THEN 'Not Ticked'
            ELSE 'This Milestone'
        END AS progress_status
    FROM daily_members LEFT JOIN daily_furthest_tasks f USING (as_of, user_id)
    WHERE as_of = DATE '2024-01-09'
)
SELECT n.user_id, if(o.user_id IS NULL, 'joined', 'moved') AS change_kind,
    o.milestone AS old_milestone, n.milestone AS new_milestone,
    o.task AS old_task, n.task AS new_task,
    o.progress_status AS old_status, n.progress_status AS new_status
FROM student_roster n LEFT JOIN earlier o ON o.user_id = n.user_id
WHERE o.milestone IS DISTINCT FROM n.milestone
    OR o.task IS DISTINCT FROM n.task
    OR o.progress_status IS DISTINCT FROM n.progress_status
