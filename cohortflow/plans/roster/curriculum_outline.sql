-- uses: course_tasks
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY project, milestone_idx, task_idx, task_id) AS row_no
    FROM course_tasks
)
SELECT task_id, row_no, project_id, project, milestone_id, milestone, milestone_idx,
    milestone_duration, task, task_idx,
    row_no = min(row_no) OVER (PARTITION BY milestone_id) AS opens_milestone,
    row_no = max(row_no) OVER (PARTITION BY milestone_id) AS closes_milestone,
    row_no = max(row_no) OVER (PARTITION BY project) AS closes_project
FROM numbered
