WITH openings AS (
    SELECT DISTINCT user_id, quiz_id, landed_at
    FROM quiz_scores
    WHERE user_id IS NOT NULL AND landed_at IS NOT NULL
),
gaps AS (
    SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at) AS gap
    FROM openings
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY user_id ORDER BY landed_at
    ) AS session_no
    FROM gaps
)
SELECT user_id, min(landed_at) AS session_start, max(landed_at) AS session_end, count(*) AS openings
FROM numbered
GROUP BY user_id, session_no
