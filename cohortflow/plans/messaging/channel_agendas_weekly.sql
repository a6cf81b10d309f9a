-- uses: channel_week
SELECT channel_id, unnest((SELECT list(channel_week) FROM channel_week), recursive := true)
FROM (SELECT DISTINCT channel_id FROM chat_messages)
