-- uses: support_requests
SELECT requester, count(*) AS estimated_requests, sum(count(*)) OVER ()::BIGINT AS total_requests
FROM support_requests
GROUP BY requester
QUALIFY requester <> '' AND estimated_requests * 1000 >= total_requests
