-- uses: room_assignments
SELECT
    row_number() OVER (
        ORDER BY project_idx DESC, milestone_idx DESC, task_idx DESC, lesson_idx DESC, user_id
    ) AS row_no,
    group_name, r.*
FROM student_roster r JOIN room_assignments USING (user_id)
