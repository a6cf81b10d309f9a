-- uses: graded_attempts
WITH learners AS (
    SELECT user_id, quiz_id, count(*) AS tries, first(share ORDER BY submitted_at, share) AS share
    FROM graded_attempts
    WHERE submitted_at IS NOT NULL AND graded_attempts.share IS NOT NULL
    GROUP BY user_id, quiz_id
)
SELECT id AS lesson_id, count(user_id) AS learners, count(*) FILTER (tries > 1) AS retried,
    avg(share) AS first_try_mean
FROM lessons LEFT JOIN learners USING (quiz_id)
GROUP BY id
