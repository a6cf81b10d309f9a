-- uses: support_requests
WITH totals AS (
    SELECT c.channel_id, count(ts) AS requests, count(*) FILTER (r.answered) AS answered,
        count(*) FILTER (NOT r.answered) AS unanswered,
        coalesce(string_agg(requester, ', ' ORDER BY ts DESC) FILTER (NOT r.answered), '')
            AS waiting
    FROM (SELECT DISTINCT channel_id FROM chat_messages) c
    LEFT JOIN support_requests r ON r.channel_id = c.channel_id AND ts >= TIMESTAMP '2024-01-15'
    GROUP BY c.channel_id
)
SELECT *, concat_ws(
    chr(10), 'From ' || requests || ' support requests: ', answered || ' were answered,',
    unanswered || ' were not answered', '', waiting || ' are waiting for a reply'
) AS digest
FROM totals
