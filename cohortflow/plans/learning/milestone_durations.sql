WITH firsts AS (
    SELECT user_id, task_id, epoch_us(min(timestamp_completed)) AS micros
    FROM project_tasks_complete
    GROUP BY ALL
),
spans AS (
    SELECT milestone_id, (max(micros) - min(micros)) / 86400e6 AS days
    FROM firsts JOIN project_tasks t ON t.id = task_id
    GROUP BY user_id, milestone_id
    HAVING count(micros) = (
        SELECT count(*) FROM project_tasks o WHERE o.milestone_id = t.milestone_id
    )
)
SELECT m.id AS milestone_id, duration AS planned_days, count(days) AS finishers,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    if(duration IS NULL, NULL, count(*) FILTER (days > duration)) AS overran
FROM project_milestones m LEFT JOIN spans s ON s.milestone_id = m.id
GROUP BY m.id, duration
