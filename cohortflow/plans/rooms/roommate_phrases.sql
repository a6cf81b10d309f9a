-- uses: room_assignments, printed_names
WITH seated AS (FROM room_assignments JOIN printed_names USING (user_id)),
listed AS (
    SELECT me.user_id, me.room, me.display_name, count(other.user_id) AS roommate_count,
        list(other.display_name ORDER BY other.seat) AS names
    FROM seated me LEFT JOIN seated other ON other.room = me.room AND other.user_id <> me.user_id
    GROUP BY ALL
)
SELECT user_id, room, display_name, roommate_count,
    CASE roommate_count
        WHEN 0 THEN NULL
        WHEN 1 THEN names[1]
        WHEN 2 THEN names[1] || ' and ' || names[2]
        ELSE array_to_string(names[:-2], ', ') || ', and ' || names[-1]
    END AS roommates
FROM listed
