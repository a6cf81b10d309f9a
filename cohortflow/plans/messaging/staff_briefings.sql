-- uses: room_assignments_by_cohort, printed_names
SELECT room, group_name, count(*) AS members,
    '- Room ' || room || string_agg(
        chr(10) || chr(9) || '- ' || full_name || '. Lesson: ' || coalesce(lesson_name, '---'), ''
        ORDER BY seat
    ) AS block
FROM room_assignments_by_cohort
JOIN printed_names USING (user_id)
JOIN student_roster USING (user_id)
GROUP BY room, group_name
