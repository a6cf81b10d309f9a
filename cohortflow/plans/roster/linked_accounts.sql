WITH RECURSIVE links AS (
    SELECT a.user_id AS one, b.user_id AS other
    FROM users a JOIN users b ON lower(trim(a.email, ' ')) = lower(trim(b.email, ' '))
    WHERE contains(a.email, '@')
    UNION
    SELECT a.user_id, b.user_id
    FROM users a JOIN users b USING (slack_id)
    WHERE starts_with(slack_id, 'U')
),
reached AS (
    SELECT user_id, user_id AS account FROM users
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = account
)
SELECT user_id, min(account) AS person_id, count(*) AS accounts FROM reached GROUP BY user_id
