-- uses: graded_attempts
SELECT user_id, quiz_id, first(share ORDER BY submitted_at, share) AS actual
FROM graded_attempts
WHERE submitted_at IS NOT NULL AND share IS NOT NULL
GROUP BY user_id, quiz_id
HAVING min(submitted_at) >= TIMESTAMP '2023-12-15'
