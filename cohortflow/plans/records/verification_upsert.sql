WITH sides AS (
    SELECT user_id, task_id,
        coalesce(timestamp_completed < TIMESTAMP '2023-12-01', false) AS is_stored,
        min(timestamp_completed) AS completed_at, max(verified) AS verified
    FROM project_tasks_complete
    GROUP BY ALL
)
SELECT user_id, task_id, s.completed_at,
    if(u.is_stored IS NOT NULL AND (s.is_stored IS NULL OR NOT s.verified), u.verified, s.verified)
        AS verified,
    CASE
        WHEN s.is_stored IS NULL THEN 'inserted'
        WHEN u.is_stored IS NULL THEN 'untouched'
        WHEN NOT s.verified THEN 'updated'
        ELSE 'rejected'
    END AS action
FROM (FROM sides WHERE is_stored) s
FULL JOIN (FROM sides WHERE NOT is_stored) u USING (user_id, task_id)
