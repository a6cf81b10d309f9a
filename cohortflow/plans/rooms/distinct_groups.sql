-- uses: room_assignments
SELECT group_name, count(*) AS students, count(DISTINCT room) AS rooms
FROM room_assignments
GROUP BY group_name
