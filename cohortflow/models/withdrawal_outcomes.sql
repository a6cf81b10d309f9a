SELECT user_id, status IS NOT DISTINCT FROM 'withdrawn' AS withdrawn
FROM students
WHERE start_date_iso >= TIMESTAMP '2023-07-01' AND start_date_iso < TIMESTAMP '2023-11-01'
