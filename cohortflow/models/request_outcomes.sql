-- uses: support_requests
SELECT channel_id, ts, NOT answered AS unanswered
FROM support_requests
WHERE ts >= TIMESTAMP '2024-01-08'
