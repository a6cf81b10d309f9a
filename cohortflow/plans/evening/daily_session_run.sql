-- uses: room_assignments, recipient_status
SELECT group_name, count(*) AS progress_rows, count(*) AS checklist_rows, count(*) AS messages,
    count(DISTINCT room) AS rooms, min(room) AS first_room, max(room) AS last_room,
    count(*) FILTER (delivery_status = 'send') AS to_send,
    count(*) FILTER (delivery_status = 'suppressed') AS suppressed,
    count(*) FILTER (delivery_status = 'no_id') AS no_id
FROM room_assignments JOIN recipient_status USING (user_id)
GROUP BY group_name
