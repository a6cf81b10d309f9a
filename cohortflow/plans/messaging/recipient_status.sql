SELECT user_id, slack_id,
    CASE
        WHEN slack_id IN (SELECT slack_id FROM users WHERE opted_out) THEN 'suppressed'
        WHEN starts_with(slack_id, 'U') THEN 'send'
        ELSE 'no_id'
    END AS delivery_status
FROM users
