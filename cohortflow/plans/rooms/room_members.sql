-- uses: room_assignments, printed_names
SELECT room, group_name, count(*) AS members,
    string_agg(user_id::VARCHAR, '|' ORDER BY seat) AS user_ids,
    string_agg(full_name, '|' ORDER BY seat) AS names,
    string_agg(project_name, '|' ORDER BY seat) AS projects
FROM room_assignments JOIN printed_names USING (user_id)
GROUP BY room, group_name
