-- uses: channel_day
SELECT channel_id, unnest((SELECT list(channel_day) FROM channel_day), recursive := true)
FROM (SELECT DISTINCT channel_id FROM chat_messages)
