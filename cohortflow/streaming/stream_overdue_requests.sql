-- uses: first_replies
SELECT channel_id, ts, ts + INTERVAL 2 HOUR AS due_at, first_reply_at
FROM first_replies
WHERE (first_reply_at IS NULL OR first_reply_at > due_at)
    AND due_at <= (SELECT max(ts) FROM chat_messages)
