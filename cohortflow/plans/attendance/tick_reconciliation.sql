WITH accounts AS (
    SELECT user_id, lower(trim(email, ' ')) AS email FROM users WHERE contains(email, '@')
)
SELECT session_date, sheet_row, count(DISTINCT a.user_id) AS accounts,
    count(DISTINCT task_id) AS tasks_ticked,
    CASE
        WHEN count(a.user_id) = 0 THEN 'no_account'
        WHEN count(task_id) > 0 THEN 'confirmed'
        ELSE 'unconfirmed'
    END AS verdict
FROM filled_checklists c
LEFT JOIN accounts a ON a.email = lower(trim(c.email, ' '))
LEFT JOIN project_tasks_complete t ON t.user_id = a.user_id
    AND timestamp_completed::DATE BETWEEN session_date - 6 AND session_date
WHERE updated_tasks
GROUP BY session_date, sheet_row
