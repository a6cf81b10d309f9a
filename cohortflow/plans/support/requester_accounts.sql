-- uses: support_requests, room_assignments
WITH accounts AS (
    SELECT user_id, trim(regexp_replace(
        lower(concat(first_name, ' ', last_name)), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS name
    FROM users
), requests AS (
    SELECT DISTINCT channel_id, ts, requester, answered,
        nullif(regexp_replace(lower(requester), '[\t-\r\x{85}\pZ]+', ' ', 'g'), '') AS name,
        regexp_extract_all(text, '^[^(]*\(([^)]*)\)', 1)[1] AS project
    FROM support_requests JOIN chat_messages USING (channel_id, ts)
), enrolments AS (
    SELECT DISTINCT user_id, name AS project, user_id AS enrolled
    FROM user_projects JOIN projects ON id = project_id
), counted AS (
    SELECT channel_id, ts, requester, answered,
        count(user_id) AS namesakes, count(enrolled) AS on_project,
        CASE WHEN count(user_id) = 1 THEN min(user_id) WHEN count(enrolled) = 1 THEN min(enrolled)
            END AS user_id
    FROM requests LEFT JOIN accounts USING (name) LEFT JOIN enrolments USING (user_id, project)
    GROUP BY channel_id, ts, requester, answered
)
SELECT counted.*, room FROM counted LEFT JOIN room_assignments USING (user_id)
