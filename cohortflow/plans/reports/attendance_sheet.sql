-- uses: room_assignments, printed_names
WITH seated AS (
    SELECT *, count(DISTINCT project_name) OVER (PARTITION BY room) > 1 AS is_mixed
    FROM room_assignments
    JOIN student_roster USING (user_id, project_name)
    JOIN printed_names USING (user_id)
)
SELECT
    1 + row_number() OVER (
        ORDER BY room, if(is_mixed, project_name, '') DESC,
            if(is_mixed, '', printed_preferred_name), seat
    ) AS row_no,
    user_id, project_name AS project, room AS breakout_room,
    coalesce(lesson_name, '---') AS last_lesson, coalesce(milestone, '---') AS milestone,
    coalesce(task, '---') AS last_task, printed_preferred_name AS first_name,
    printed_last_name AS last_name, coalesce(email, '---') AS email,
    false AS is_here, false AS seen_instructor, false AS updated_tasks, '' AS comment_text
FROM seated
