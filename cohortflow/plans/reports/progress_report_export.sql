-- uses: student_roster
SELECT
    row_number() OVER (
        ORDER BY project_name DESC, project_idx DESC NULLS FIRST, milestone_idx DESC NULLS FIRST,
            task_idx DESC NULLS FIRST, user_id
    ) AS row_no,
    user_id, coalesce(first_name, '---') AS name, coalesce(last_name, '---') AS last_name,
    project_name, coalesce(milestone, '---') AS milestone, coalesce(task, '---') AS task
FROM student_roster
