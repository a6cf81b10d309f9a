-- uses: graded_attempts
WITH quizzes AS (
    SELECT user_id, quiz_id, count(*) AS tries, max(share) AS best FROM graded_attempts GROUP BY ALL
)
SELECT user_id, sum(tries)::BIGINT AS attempts, count(*) AS quizzes_attempted,
    count(*) FILTER (best >= 0.75) AS quizzes_passed, avg(best) AS average_score,
    quizzes_passed / quizzes_attempted AS proportion_passed
FROM quizzes
GROUP BY user_id
