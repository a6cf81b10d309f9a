-- uses: room_assignments_by_cohort, printed_names
WITH lines AS (
    SELECT group_name, room, seat, user_id, chr(9) || '- ' || full_name AS line
    FROM room_assignments_by_cohort JOIN printed_names USING (user_id)
    UNION
    SELECT group_name, room, 0, NULL, '- Room ' || room FROM room_assignments_by_cohort
)
SELECT group_name, row_number() OVER (PARTITION BY group_name ORDER BY room, seat) AS line_no,
    room, user_id, line
FROM lines
