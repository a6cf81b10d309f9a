-- uses: eligible_students, current_projects, latest_quiz_lesson, furthest_task
SELECT e.*, project_name, lesson_name, lesson_idx,
    project_idx, milestone, milestone_idx, task, task_idx,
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
FROM eligible_students e
JOIN current_projects USING (user_id)
LEFT JOIN latest_quiz_lesson USING (user_id)
LEFT JOIN furthest_task f USING (user_id)
