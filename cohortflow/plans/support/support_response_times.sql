-- uses: first_replies
WITH waits AS (SELECT *, (epoch_us(first_reply_at) - epoch_us(ts)) / 1e6 AS wait FROM first_replies)
SELECT channel_id, ts::DATE AS day, count(*) AS requests, count(*) FILTER (answered) AS answered,
    count(wait) AS replied, median(wait) AS median_wait, max(wait) AS max_wait
FROM waits
GROUP BY channel_id, day
