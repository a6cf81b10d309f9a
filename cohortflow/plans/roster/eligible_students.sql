SELECT user_id, first_name, last_name, preferred_name, email, slack_id, start_date, start_date_iso
FROM users JOIN students USING (user_id)
WHERE status = 'enrolled'
    AND start_date_iso < TIMESTAMP '2024-01-16'
    AND last_name IS DISTINCT FROM 'Student'
    AND start_date IS DISTINCT FROM 'None'
