SELECT DISTINCT channel_id, ts,
    regexp_replace(
        split_part(coalesce(text, ''), '(', 1), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ) AS requester,
    reactions IS NOT NULL OR latest_reply IS NOT NULL AS answered
FROM chat_messages
WHERE bot_id = 'B_SUPPORT'
