-- uses: support_requests
SELECT *, (
    SELECT min(m.ts) FROM chat_messages m
    WHERE m.channel_id = r.channel_id AND m.thread_ts = r.ts AND m.ts > r.ts
) AS first_reply_at
FROM support_requests r
