WITH bests AS (
    SELECT user_id, quiz_id, score, submitted_at, submitted_at < TIMESTAMP '2023-12-01' AS is_stored
    FROM quiz_scores
    WHERE user_id IS NOT NULL AND submitted_at IS NOT NULL AND isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, quiz_id, is_stored ORDER BY score DESC, submitted_at
    ) = 1
)
SELECT user_id, quiz_id, score, submitted_at,
    CASE count(*) OVER (PARTITION BY user_id, quiz_id)
        WHEN 1 THEN if(is_stored, 'untouched', 'inserted')
        ELSE if(is_stored, 'rejected', 'updated')
    END AS action
FROM bests
QUALIFY row_number() OVER (PARTITION BY user_id, quiz_id ORDER BY score DESC, submitted_at) = 1
