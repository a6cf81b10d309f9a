-- uses: support_requests
SELECT channel_id, ts::DATE AS day, count(*) AS requests, count(*) FILTER (r.answered) AS answered,
    count(*) FILTER (NOT r.answered) AS unanswered
FROM support_requests r
GROUP BY channel_id, day
